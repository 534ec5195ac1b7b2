"""JSON objects whose fields are not known beforehand, and what fields they turn out to have."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stage_table

#: The JSON type of a variant value, from the SQL type that Spark reports for it.
JSON_TYPE = """CASE regexp_extract(schema_of_variant(value), '^[A-Z]+', 0) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def parsed_objects(lines: DataFrame, line: str = "value") -> DataFrame:
    """The rows with ``data``, the line as a variant, and ``unreadable``, the line itself where it is no JSON.

    Nothing is declared: any field can be queried by its path, as in
    ``variant_get(data, '$.customer.id', 'long')``.
    """
    kept = [F.col(c) for c in lines.columns if c != line]
    return lines.select(*kept, F.try_parse_json(line).alias("data"), F.col(line).alias("_line")).select(
        *kept, "data", F.when(F.col("data").isNull(), F.col("_line")).alias("unreadable"))


def field_report(objects: DataFrame, delivery: str, data: str = "data") -> DataFrame:
    """One row per field path and JSON type: path, json_type, records, and the first and last delivery with it.

    Nested objects are followed to any depth, with names joined by a dot.  Arrays
    count as one value.  Each level of nesting is a pass of its own, so that only
    counts are shuffled, however many fields there are.
    """
    spark = objects.sparkSession
    values = objects.select(F.col(delivery).alias("delivery"), F.lit("").alias("prefix"), F.col(data).alias("value"))
    levels = []
    while True:
        inside = spark.sql(f"""SELECT o.delivery, concat(o.prefix, f.key) AS path, f.value
            FROM (SELECT * FROM {{values}} WHERE value IS NOT NULL AND {JSON_TYPE} = 'object') o,
            LATERAL variant_explode(o.value) f""", values=values)
        fields = inside.withColumn("json_type", F.expr(JSON_TYPE))
        levels.append(stage_table(spark, fields.groupBy("path", "json_type").agg(
            F.count("*").alias("records"), F.min("delivery").alias("first_batch"), F.max("delivery").alias("last_batch")), "fields"))
        if levels[-1].where("json_type = 'object'").isEmpty():
            return reduce(DataFrame.unionByName, levels)
        values = fields.where("json_type = 'object'").select("delivery", F.concat("path", F.lit(".")).alias("prefix"), "value")
