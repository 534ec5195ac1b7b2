"""Hot keys: one email shared by a third of all accounts, one key of copies
holding a third of all lines.  Results stay whole and exact."""

from pyspark.sql import functions as F

from strata.operators import identity as I
from strata.operators import quality as Q
from strata.plans.common import sources
from strata.session import configure


def test_identity_with_one_hot_email(spark):
    n = 3000
    # Made-up accounts: every third shares one address (in varying case and blanks).
    customers = spark.range(1, n + 1).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("name"), F.col("id")).alias("name"),
        F.when(F.col("id") % 3 == 0, F.when(F.col("id") % 2 == 0, F.lit(" Hot@X.com")).otherwise(F.lit("hot@x.com ")))
        .otherwise(F.concat(F.lit("u"), F.col("id"), F.lit("@x.com"))).alias("email"),
        F.lit(None).cast("string").alias("city"))
    out = {r.customer_id: (r.cluster_id, r.cluster_size) for r in I.customer_clusters(customers).collect()}
    assert len(out) == n
    assert all(out[i] == (3, n // 3) for i in range(3, n + 1, 3))
    assert all(out[i] == (i, 1) for i in range(1, n + 1) if i % 3)


def test_dedup_with_a_hot_group_of_copies(spark):
    lines = spark.range(0, 30000).select(
        F.when(F.col("id") < 10000, F.lit(0)).otherwise(F.col("id")).alias("order_item_id"),
        F.lit(7).cast("bigint").alias("order_id"), F.lit(1).cast("bigint").alias("product_id"),
        F.lit(1).alias("quantity"), F.lit(2.5).cast("decimal(10,2)").alias("unit_price"))
    out = Q.dedup_order_items(lines)
    assert out.count() == 20001
    assert out.where("order_item_id = 0").count() == 1


def test_large_tables_are_read_and_shuffled_in_more_tasks_not_larger_ones(spark, tmp_path):
    configure(spark)
    path = f"{tmp_path}/noise"
    spark.range(0, 12_000_000, 1, 1).select(F.rand(1).alias("x")).write.parquet(path)      # about 96 MB in one file
    noise = spark.read.parquet(path)
    assert noise.rdd.getNumPartitions() >= 6
    assert noise.repartition("x").rdd.getNumPartitions() == 8      # as many as there are; 64 MB each would give fewer


def test_shuffles_of_large_tables_have_more_partitions_not_larger_ones(spark, tmp_path):
    own = spark.newSession()        # keeps its settings to itself
    own.range(0, 6_000_000, 1, 4).select(F.rand(1).alias("x")).write.parquet(f"{tmp_path}/order_items.parquet")     # about 48 MB
    own.range(10).write.parquet(f"{tmp_path}/products.parquet")
    items, _ = sources(own, str(tmp_path), "order_items", "products")
    sources(own, str(tmp_path), "products")      # a small table read later takes nothing back
    rows = items.groupBy("x").count().groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.count("*")).first()
    assert rows[0] < 600_000 and rows[1] > 8
