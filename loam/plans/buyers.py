"""Reports on buyers: who comes back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.operators.relational import top_k_per_group
from loam.sources.tables import read_table

COMPANIONS = 5


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of the first order, the share of those buyers who order again in each later week.

    Users are reduced to the set of weeks in which they ordered, so that one shuffle by
    user finds their first week too; all later steps work on one row per pair of weeks.
    """
    orders = read_table(spark, folder, "purchase_orders").where("user_id IS NOT NULL AND order_date IS NOT NULL")
    weeks = F.collect_set(F.to_date(F.date_trunc("week", "order_date"))).alias("weeks")
    users = orders.groupBy("user_id").agg(weeks).select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = users.groupBy("cohort_week", "week").agg(F.count("*").alias("buyers"))
    per_week = F.map_from_entries(F.collect_list(F.struct("week", "buyers"))).alias("found")
    cohorts = active.groupBy("cohort_week").agg(per_week, F.max("week").alias("last"))
    later = F.floor(F.datediff(F.max("last").over(Window.partitionBy()), "cohort_week") / 7).cast("int")
    rows = cohorts.withColumn("later", later).select("cohort_week", "found", F.explode(F.sequence(F.lit(0), "later")).alias("weeks_later"))
    users_of = F.col("found")[F.col("cohort_week")]
    buyers = F.coalesce(F.try_element_at("found", F.date_add("cohort_week", F.col("weeks_later") * 7)), F.lit(0))
    return rows.select("cohort_week", "weeks_later", users_of.alias("cohort_users"), buyers.cast("long").alias("buyers"), (buyers / users_of).alias("share"))


BUYER_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT user_id, CAST(date_trunc('week', order_date AT TIME ZONE 'UTC') AS DATE) AS week
           FROM purchase_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM o GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1),
w AS (SELECT cohort_week, cohort_users, unnest(range(date_diff('day', cohort_week, (SELECT max(week) FROM o)) // 7 + 1)) AS weeks_later FROM n),
b AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_later, count(*) AS buyers FROM o JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, CAST(weeks_later AS INT) AS weeks_later, cohort_users, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / cohort_users AS share
FROM w LEFT JOIN b USING (cohort_week, weeks_later)
"""


def bought_together(bought: DataFrame, companions: int) -> DataFrame:
    """For each product, the products that most of its buyers also bought.

    ``bought`` has one row per ``user_id`` and ``product_id``. Each pair of products is
    counted in one direction only and turned round afterwards, when there is one row per pair.
    """
    other = bought.select("user_id", F.col("product_id").alias("companion_id"))
    pairs = bought.join(other, "user_id").where("product_id < companion_id").groupBy("product_id", "companion_id").agg(F.count("*").alias("buyers"))
    both = F.inline(F.array(F.struct("product_id", "companion_id", "buyers"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "buyers")))
    order = [F.desc("buyers"), F.asc("companion_id")]
    top = top_k_per_group(pairs.select(both), ["product_id"], order, companions, salt_on="companion_id")
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("product_id").orderBy(*order)))
    sizes = bought.groupBy("product_id").agg(F.count("*").alias("all_buyers"))
    return ranked.join(sizes, "product_id").select("product_id", "rank", "companion_id", "buyers", (F.col("buyers") / F.col("all_buyers")).alias("share"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations: the five products that most buyers of a product also bought."""
    orders = read_table(spark, folder, "purchase_orders")
    return bought_together(orders.where("user_id IS NOT NULL AND product_id IS NOT NULL").select("user_id", "product_id").distinct(), COMPANIONS)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM purchase_orders WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS all_buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS buyers FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, companion_id) AS rank FROM p)
SELECT product_id, rank, companion_id, buyers, buyers / all_buyers AS share FROM r JOIN n USING (product_id) WHERE rank <= 5
"""
