"""Products to offer each client next, from what similar clients bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealstar.functions.text import product_tokens, resolve_id
from dealstar.plans.audits import normalized_product
from dealstar.plans.outlook import WON_STATUS
from dealstar.sources.staging import materialize

#: Scores of clients and products that one task sums up, about.
TASK_SCORES = 2_000_000


def product_recommendations(staging: DataFrame, per_client: int = 5) -> DataFrame:
    """``Organization_ID_NK, rank, product, score``: each client's best products
    among those it never bought.

    Two products are similar as far as the same clients bought both. A product's
    score is its summed similarity to all that the client bought. Purchases are
    reduced to one row per client and product first; a client then gives at most
    one pair for any two products of the catalogue, counted before they are shuffled.
    Clients are dealt to tasks with all they bought, and their scores are summed and
    ranked there, so that scores aren't shuffled while the similarities are few
    enough to be broadcast.
    """
    won = staging.where(resolve_id("Status_Id") == WON_STATUS).select(
        resolve_id("Organization_ID").alias("client"), F.explode(product_tokens("Product_Name")).alias("Product")
    )
    bought = won.select("client", normalized_product("Product").alias("product"))
    bought = materialize(bought.where("client is not null and product <> ''").distinct(), "bought")
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    other = bought.withColumnRenamed("product", "other")
    both = bought.join(other, "client").where("product < other").groupBy("product", "other").agg(F.count(F.lit(1)).alias("both"))
    alike = (
        both.join(buyers, "product")
        .join(buyers.select(F.col("product").alias("other"), F.col("buyers").alias("others")), "other")
        .select("product", "other", (F.col("both") / F.sqrt(F.col("buyers") * F.col("others"))).alias("alike"))
    )
    alike = alike.union(alike.select("other", "product", "alike")).withColumn("own", F.lit(False))
    # a product beside itself marks what the client has already
    alike = alike.union(buyers.select("product", F.col("product").alias("other"), F.lit(0.0), F.lit(True)))
    alike = materialize(alike, "alike")
    clients, products = bought.agg(F.countDistinct("client")).first()[0], buyers.count()
    least = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_client = other.repartition(max(1, least, -(-clients * products // TASK_SCORES)), "client")
    scores = by_client.join(alike, "other").groupBy("client", "product").agg(
        F.round(F.sum("alike"), 9).alias("score"), F.max("own").alias("own")
    )
    best = Window.partitionBy("client").orderBy(F.desc("score"), "product")
    return (
        scores.where("score > 0 and not own")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= per_client)
        .select(F.col("client").alias("Organization_ID_NK"), F.col("rank").cast("long").alias("rank"), "product", "score")
    )
