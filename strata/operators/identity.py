"""Customer identity resolution: clusters of accounts that look like one person.

Two accounts are linked when their normalised emails are equal, or when their
names are equal and their normalised cities are equal.  Clusters are the
connected components of these links.

No pair of accounts is ever emitted.  Each shared key (an email, or a name and
city) is a group, and every account of a group is linked to the group's
smallest account.  The connected components of these links are the clusters;
the number of passes grows with the logarithm of the longest chain of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import compose_col
from strata.operators.components import connected_components
from strata.session import stage_table


def account_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, kind, key1, key2) memberships in shared-key groups."""
    c = customers.select("customer_id", "name",
                         F.lower(F.trim("email")).alias("email_key"),
                         F.lower(F.trim(compose_col("city"))).alias("city_key"))
    by_email = (c.where(F.col("email_key").isNotNull())
                .select("customer_id", F.lit("email").alias("kind"), F.col("email_key").alias("key1"),
                        F.lit("").alias("key2")))
    by_place = (c.where(F.col("city_key").isNotNull() & F.col("name").isNotNull())
                .select("customer_id", F.lit("name_city").alias("kind"), F.col("name").alias("key1"),
                        F.col("city_key").alias("key2")))
    return by_email.unionByName(by_place)


def customer_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in its cluster) and cluster_size."""
    spark = customers.sparkSession
    members = stage_table(spark, account_keys(customers), "account_keys")
    first = members.groupBy("kind", "key1", "key2").agg(F.min("customer_id").alias("first_id"))
    links = members.join(first, ["kind", "key1", "key2"]).select("customer_id", "first_id")
    found = connected_components(spark, links, "customer_id", "first_id")
    labels = stage_table(spark, customers.select("customer_id").join(
        found, F.col("customer_id") == F.col("node"), "left").select(
            "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")), "clusters")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


# Reference SQL (DuckDB dialect): components by recursive reachability, used by the tests.
CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE k AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email)) AS key1, '' AS key2 FROM customers WHERE email IS NOT NULL
    UNION ALL
    SELECT customer_id, 'name_city', name, lower(trim(nfc_normalize(city))) FROM customers WHERE city IS NOT NULL),
e AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM k a JOIN k b USING (kind, key1, key2)),
reach(x, y) AS (SELECT customer_id, customer_id FROM customers
                UNION SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x),
c AS (SELECT x AS customer_id, MIN(y) AS cluster_id FROM reach GROUP BY x)
SELECT customer_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""
