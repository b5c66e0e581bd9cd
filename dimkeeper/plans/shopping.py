"""What shoppers do: products bought together, and the way from cart to payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.plans.messages import source_latest_images
from dimkeeper.plans.replay import DEFAULT_DATABASE, Replay


def _field(name: str) -> Column:
    return F.try_element_at("data", F.lit(name)).alias(name)


def product_pairs(baskets: DataFrame) -> DataFrame:
    """``(sku_a, sku_b, n_orders, n_a, n_b, lift)`` for every two products that an order holds together.

    ``baskets`` has ``order_id`` and ``sku_id``; repeated rows count once. Orders of a single product are
    counted, but left out of the join that makes the pairs.
    """
    baskets = baskets.dropna().distinct()
    sold = baskets.groupBy("sku_id").agg(F.count("*").alias("n"))
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("n"))
    total = sizes.agg(F.count("*")).first()[0]
    shared = baskets.join(sizes.where("n > 1").select("order_id"), "order_id")
    pairs = (shared.withColumnRenamed("sku_id", "sku_a").join(shared.withColumnRenamed("sku_id", "sku_b"), "order_id")
             .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("n_orders")))
    counted = (pairs.join(sold.withColumnsRenamed({"sku_id": "sku_a", "n": "n_a"}), "sku_a")
               .join(sold.withColumnsRenamed({"sku_id": "sku_b", "n": "n_b"}), "sku_b"))
    lift = F.col("n_orders").cast("double") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("sku_a", "sku_b", "n_orders", "n_a", "n_b", lift.alias("lift"))


def bought_together(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Products that orders hold together, with how much more often than by chance (``lift``)."""
    lines = source_latest_images(spark, folder, database).where(F.col("table_name") == "order_detail")
    return product_pairs(lines.select(_field("order_id"), _field("sku_id")))


def sku_purchase_funnel(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Per product, the users who put it into their cart, ordered it after that, and paid for that order after that.

    Carts and payments shrink to one row per shopper and order before they meet the order lines.
    """
    inserts = Replay(spark, folder, database=database).admitted.where(F.col("type") == "insert")

    def rows(table: str, *names: str) -> DataFrame:
        return inserts.where(F.col("table_name") == table).select("seq", *[_field(n) for n in names]).dropna()

    carts = rows("cart_info", "sku_id", "user_id").groupBy("sku_id", "user_id").agg(F.min("seq").alias("carted"))
    buyers = rows("order_info", "id", "user_id").select(F.col("id").alias("order_id"), "user_id").distinct()
    payments = rows("payment_info", "order_id").groupBy("order_id").agg(F.max("seq").alias("paid"))
    lines = rows("order_detail", "sku_id", "order_id").join(buyers, "order_id").join(payments, "order_id", "left")
    after = carts.join(lines, ["sku_id", "user_id"], "left")
    ordered = F.coalesce(F.col("seq") > F.col("carted"), F.lit(False))
    steps = after.groupBy("sku_id", "user_id").agg(
        F.max(ordered).alias("ordered"), F.max(ordered & F.coalesce(F.col("paid") > F.col("seq"), F.lit(False))).alias("paid"))
    return steps.groupBy("sku_id").agg(F.count("*").alias("n_carted"), F.count_if("ordered").alias("n_ordered"),
                                       F.count_if("paid").alias("n_paid"))
