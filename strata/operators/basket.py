"""Market-basket analysis of completed orders.

Each order is a transaction: the set of its distinct product ids.  Pairs are
counted directly.  Frequent itemsets and rules come from Spark ML's parallel FP-growth, which grows
conditional trees per item instead of listing every pair inside an order, so
a large basket does not explode into all of its pairs.  Support thresholds are
turned into an exact minimum count once, in integer arithmetic, so that float
rounding can never move the cut.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir, stage_table


def transactions(sales: DataFrame) -> DataFrame:
    """One row per order: its distinct product ids, ascending."""
    return sales.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _stored_transactions(sales: DataFrame) -> DataFrame:
    """Transactions written once to the shared checkpoint folder: FP-growth
    passes over them several times, and a checkpoint holds no executor memory
    and survives the loss of an executor."""
    shared_dir(sales.sparkSession)
    return transactions(sales).checkpoint(eager=True)


def min_count(min_support: float, n: int) -> int:
    """Smallest whole count c with c >= min_support x n (exactly)."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


def _itemsets(sales: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """(every frequent itemset as ascending items and freq, the number of orders).

    Single products are counted directly.  FP-growth then only gets what can hold
    a larger set: the frequent products of orders with two or more of them.
    """
    spark = sales.sparkSession
    baskets = _stored_transactions(sales)
    n = baskets.count()
    least = min_count(min_support, n)
    lines = baskets.select("order_id", F.explode("items").alias("item"))
    singles = stage_table(spark, lines.groupBy("item").agg(F.count("*").alias("freq")).where(F.col("freq") >= least), "frequent_items")
    shared = (lines.join(singles.select("item"), "item").groupBy("order_id").agg(F.collect_list("item").alias("items"))
              .where(F.size("items") > 1).checkpoint(eager=True))
    m = shared.count()
    # Half an order below the limit, so that no rounding moves it; nothing is frequent if all orders are too few.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / m) if m else 1.0).fit(shared)
    larger = model.freqItemsets.where((F.col("freq") >= least) & (F.size("items") > 1))
    found = singles.select(F.array("item").alias("items"), "freq").unionByName(
        larger.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")))
    return stage_table(spark, found, "itemsets"), n


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every itemset held by at least min_support x N orders: items, size, freq."""
    return _itemsets(sales, min_support)[0].select("items", F.size("items").cast("int").alias("size"), "freq")


def association_rules(sales: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent from the frequent itemsets, with
    confidence >= min_confidence, lift and support."""
    itemsets, n = _itemsets(sales, min_support)
    total = F.lit(float(n))
    whole = itemsets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    whole = whole.withColumn("antecedent", F.array_except("items", F.array("consequent")))
    before = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    after = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("freq") / F.col("n_antecedent")
    return (whole.join(before, "antecedent").join(after, "consequent").where(confidence >= min_confidence)
            .select("antecedent", "consequent", confidence.alias("confidence"),
                    (confidence / (F.col("n_consequent") / total)).alias("lift"), (F.col("freq") / total).alias("support")))


def product_pair_affinity(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs bought together in at least ``min_orders`` orders, with support,
    confidence (a -> b) and lift.

    A pair can only be that common if both products are, so the others leave the
    baskets first.  Each order then gives its pairs, summed map-side; larger
    itemsets are never looked at.
    """
    lines = sales.select("order_id", "product_id").distinct()
    n = lines.select("order_id").distinct().count()
    singles = stage_table(sales.sparkSession, lines.groupBy("product_id").agg(F.count("*").alias("n_item")).where(
        F.col("n_item") >= min_orders), "products")
    baskets = lines.join(singles.select("product_id"), "product_id").groupBy("order_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("items"))
    firsts = baskets.select(F.posexplode("items").alias("at", "product_a"), "items")
    pairs = (firsts.select("product_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    a = singles.select(F.col("product_id").alias("product_a"), F.col("n_item").alias("n_a"))
    b = singles.select(F.col("product_id").alias("product_b"), F.col("n_item").alias("n_b"))
    total = F.lit(float(n))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") / total).alias("support"),
                    (F.col("orders_together") / F.col("n_a")).alias("confidence_ab"),
                    ((F.col("orders_together") / total) / ((F.col("n_a") / total) * (F.col("n_b") / total)))
                    .alias("lift")))


# Reference SQL (DuckDB dialect) for the pair counts, used by the tests.
PRODUCT_PAIR_AFFINITY_SQL = """
WITH s AS (SELECT DISTINCT i.order_id, i.product_id
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           JOIN products p ON i.product_id = p.product_id JOIN customers c ON o.customer_id = c.customer_id
           WHERE o.status = 'concluido'),
     n AS (SELECT COUNT(DISTINCT order_id) AS n FROM s),
     one AS (SELECT product_id, COUNT(*) AS k FROM s GROUP BY product_id),
     two AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
             FROM s a JOIN s b ON a.order_id = b.order_id AND a.product_id < b.product_id
             GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT t.product_a, t.product_b, t.orders_together, t.orders_together / n.n AS support,
       t.orders_together / oa.k AS confidence_ab,
       (t.orders_together / n.n) / ((oa.k / n.n) * (ob.k / n.n)) AS lift
FROM two t, n, one oa, one ob WHERE oa.product_id = t.product_a AND ob.product_id = t.product_b
"""
