"""Successive stock counts held against the sales between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.running import as_of, last_before, running_sum


def product_counts(records: DataFrame, products: DataFrame) -> DataFrame:
    """What each dropped file says of each product: product_id, file_id, counted_at and counted.

    ``records`` are the rows of readable files (file_id, dropped_at, produto,
    estoque_atual).  Names match exactly; products that share a name are each counted.
    Without any value there is no count.
    """
    summed = records.where("estoque_atual IS NOT NULL").groupBy("file_id", "dropped_at", "produto").agg(
        F.sum("estoque_atual").cast("bigint").alias("counted"))
    return summed.join(products.select("product_id", F.col("name").alias("produto")), "produto").select(
        "product_id", "file_id", F.col("dropped_at").alias("counted_at"), "counted")


def count_variance(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Each count beside the one before it and the units sold in between.

    Units are sold after the earlier count's day and up to this one's.  They are the
    difference of two running totals of the product's sales, each looked up as of
    a count's day, so no count is paired with its sales.  A product's first count
    has nothing to compare with: its last three columns are null.
    """
    daily = sales.groupBy("product_id", "order_date").agg(F.sum("quantity").cast("bigint").alias("_units"))
    totals = running_sum(daily, ["product_id"], ["order_date"], "_units", "_before").withColumn("_sold", F.col("_before") + F.col("_units"))
    dated = counts.withColumn("_day", F.col("counted_at").cast("date"))
    dated = as_of(dated, totals, ["product_id"], "_day", "order_date", "_sold", "_sold")
    dated = dated.withColumn("_this", F.struct("counted", F.coalesce("_sold", F.lit(0)).alias("sold")))
    rows = last_before(dated, ["product_id"], ["counted_at", "file_id"], "_this", "_last")
    sold = F.col("_this.sold") - F.col("_last.sold")
    return rows.select("product_id", "file_id", "counted_at", "counted", F.col("_last.counted").alias("previous_count"),
                       sold.alias("units_sold"), (F.col("counted") - F.col("_last.counted") + sold).alias("variance"))
