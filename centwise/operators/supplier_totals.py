"""Order totals credited to the suppliers of the order lines, exact to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.functions.numeric import scaled_integer, share_of_total


def order_totals_by_supplier(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Split each order's total over its lines by price and add up the parts of each supplier.

    ``orders`` has (o_orderkey, o_totalprice), ``lines`` (l_orderkey, l_suppkey,
    l_linenumber, l_extendedprice). Prices count at their shortest decimal form. What
    rounding leaves of a total goes to the order's largest part, then the first line,
    then the lowest supplier. An order without total, or whose prices are all null or add
    up to zero, credits nobody. Returns l_suppkey, lines and value_total.

    Everything is an aggregate with map-side combining or a join on the order, so neither
    an order nor a supplier with very many lines has to fit one task.
    """
    weight = scaled_integer(F.col("l_extendedprice").try_cast("decimal(18,4)"), 4).cast("bigint")
    weighted = lines.select("l_orderkey", "l_suppkey", "l_linenumber", weight.alias("_w"))
    totals = orders.select(
        F.col("o_orderkey").alias("l_orderkey"), scaled_integer(F.col("o_totalprice").try_cast("decimal(16,2)"), 2).alias("_t")
    )
    sums = weighted.groupBy("l_orderkey").agg(F.sum(F.col("_w").cast("decimal(20,0)")).cast("decimal(38,0)").alias("_d"))
    parts = weighted.join(totals.join(sums, "l_orderkey"), "l_orderkey").withColumn(
        "_r", share_of_total(F.col("_t"), F.col("_w"), F.col("_d"))
    )
    cents = F.col("_r").cast("decimal(20,0)")
    rank = F.struct(F.col("_r").isNull(), -F.abs("_r"), "l_linenumber", "l_suppkey")
    left = parts.groupBy("l_orderkey").agg(
        (F.max("_t") - F.sum(cents)).cast("decimal(20,0)").alias("_cents"), F.min_by("l_suppkey", rank).alias("l_suppkey")
    )
    credits = parts.select("l_suppkey", F.lit(1).alias("_line"), cents.alias("_cents")).unionByName(
        left.where("_cents <> 0").select("l_suppkey", F.lit(0).alias("_line"), "_cents")
    )
    return credits.groupBy("l_suppkey").agg(
        F.sum("_line").alias("lines"), (F.sum("_cents") * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(38,2)").alias("value_total")
    )
