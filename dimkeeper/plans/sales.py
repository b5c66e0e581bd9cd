"""Summaries of facts by the loaded dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkeeper.functions.typed import strict_decimal, strict_long, strict_timestamp, utc_date
from dimkeeper.operators.common import broadcast_if_small
from dimkeeper.plans.messages import source_latest_images
from dimkeeper.plans.replay import DEFAULT_DATABASE, Replay


def sales_by_brand_daily(spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Sales per day, brand and province: orders, lines, quantity and exact amount.

    Lines whose order, product, brand or province is unknown are counted under null.
    """
    images = source_latest_images(spark, folder, database)
    cells = Replay(spark, folder, database=database).final_cells

    def field(name: str):
        return F.try_element_at("data", F.lit(name))

    def dimension(table: str, qualifier: str, key: str, value: str) -> DataFrame:
        found = cells.where((F.col("sink_table") == table) & (F.col("qualifier") == qualifier))
        return broadcast_if_small(found.select(F.col("row_key").alias(key), F.col("value").alias(value)))

    amount = F.when(field("split_total_amount").rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"),
                    strict_decimal(field("split_total_amount"), 38, 2))
    lines = images.where(F.col("table_name") == "order_detail").select(
        field("order_id").alias("order_id"), field("sku_id").alias("sku_id"),
        utc_date(strict_timestamp(field("create_time"))).alias("day"),
        strict_long(field("sku_num")).alias("quantity"), amount.alias("amount"))
    orders = images.where(F.col("table_name") == "order_info").select(
        F.col("id").alias("order_id"), field("province_id").alias("province_id"))
    sold = (lines.join(orders, "order_id", "left").join(dimension("dim_sku_info", "tm_id", "sku_id", "tm_id"), "sku_id", "left")
            .groupBy("day", "tm_id", "province_id")
            .agg(F.countDistinct("order_id").alias("n_orders"), F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))
    return (sold.join(dimension("dim_base_trademark", "tm_name", "tm_id", "brand"), "tm_id", "left")
            .join(dimension("dim_base_province", "name", "province_id", "province"), "province_id", "left")
            .select("day", "tm_id", "province_id", "brand", "province", "n_orders", "n_lines", "quantity", "amount"))
