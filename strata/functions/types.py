"""Column type rules of the lake.

The lake stores six scalar types: bigint, double, boolean, timestamp, date and
string.  Every rule here is decided from the schema alone, never by scanning
values, so it costs nothing at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.DecimalType, T.FloatType, T.DoubleType)
TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def lake_type(dt: T.DataType) -> str:
    """The lake type name for a Spark type; nested and binary keep their own."""
    if isinstance(dt, FRACTIONAL):
        return "double"
    if isinstance(dt, INTEGRAL):
        return "bigint"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, TIMESTAMPS):
        return "timestamp"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, (T.StringType, T.CharType, T.VarcharType, T.NullType)):
        return "string"
    return dt.simpleString()


def _lake_cast(dt: T.DataType) -> T.DataType | None:
    """Target type for normalisation, or None when the column stays as is."""
    if isinstance(dt, FRACTIONAL) and not isinstance(dt, T.DoubleType):
        return T.DoubleType()
    if isinstance(dt, INTEGRAL) and not isinstance(dt, T.LongType):
        return T.LongType()
    if isinstance(dt, (T.NullType, T.CharType, T.VarcharType)):
        return T.StringType()
    return None


def normalize_types(df: DataFrame) -> DataFrame:
    """One projection casting every column to its lake type.

    Decimals and floats become the nearest double, small integers become
    bigint, all-null (void) columns become string; timestamps, dates, booleans,
    strings and nested columns pass unchanged.
    """
    cols = []
    for field in df.schema.fields:
        target = _lake_cast(field.dataType)
        c = F.col(f"`{field.name}`")
        cols.append(c.cast(target).alias(field.name) if target is not None else c)
    return df.select(cols)


def type_report(df: DataFrame, table_name: str) -> list[tuple[str, int, str, str]]:
    """(table_name, position, column_name, lake_type) for every column of a frame."""
    return [(table_name, i, f.name, lake_type(f.dataType))
            for i, f in enumerate(df.schema.fields, start=1)]


def coerce_date_columns(df: DataFrame) -> DataFrame:
    """Timestamp columns named ``*_date`` (case-sensitive) become their calendar day.

    Other columns, such as ``created_at`` or a text column named ``*_date``,
    pass unchanged.  A TIMESTAMP_NTZ keeps its wall-clock day: no zone shift.
    """
    changes = {f.name: F.col(f"`{f.name}`").cast(T.DateType())
               for f in df.schema.fields
               if f.name.endswith("_date") and isinstance(f.dataType, TIMESTAMPS)}
    return df.withColumns(changes) if changes else df


def parse_declared(declared: str | T.StructType) -> T.StructType:
    """A StructType from Spark DDL (``id BIGINT, name STRING``) or as given."""
    if isinstance(declared, T.StructType):
        return declared
    parsed = T.DataType.fromDDL(declared)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a column list: {declared!r}")
    return parsed


def cast_to_declared(df: DataFrame, declared: str | T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Undeclared columns are dropped.  A declared column absent from the frame
    raises ValueError at once.  Casts follow ANSI rules, so a value that does
    not fit its type fails the job that evaluates it.
    """
    schema = parse_declared(declared)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"declared columns missing from input: {missing}")
    return df.select([
        F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


# Reference SQL (DuckDB dialect): lake types from the catalog of the source views.
NORMALIZE_TYPES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE WHEN data_type LIKE 'DECIMAL%' OR data_type IN ('DOUBLE', 'FLOAT', 'REAL') THEN 'double'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'bigint'
            WHEN data_type = 'BOOLEAN' THEN 'boolean'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN data_type = 'DATE' THEN 'date'
            WHEN data_type = 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS lake_type
FROM information_schema.columns
WHERE table_name IN ('customers', 'products', 'shop_orders', 'order_items', 'order_changes')
"""

COERCE_DATE_COLUMNS_SQL = """
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status FROM shop_orders
"""
