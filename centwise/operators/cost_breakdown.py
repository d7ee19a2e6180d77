"""A company-wide cost spread over regions, nations and customers, exact to the cent at every level."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centwise.functions.numeric import INTEGER, cents_to_money, rounded_quotient, scaled_integer
from centwise.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def customer_weights(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """(region, nation, customer, weight): what each customer's orders cost, in whole cents.

    Prices count at their shortest decimal form; those that are null, NaN or too large for
    decimal(16,2) are skipped. Customers without a price or a known nation are left out.
    Orders are summed by customer before they are joined.
    """
    price = scaled_integer(F.col("o_totalprice").try_cast("decimal(16,2)"), 2)
    spent = orders.select("o_custkey", price.cast("decimal(18,0)").alias("_p")).where("_p is not null")
    spent = spent.groupBy("o_custkey").agg(F.sum("_p").cast(INTEGER).alias("weight"))
    places = nations.join(F.broadcast(regions), F.col("n_regionkey") == F.col("r_regionkey")).select("n_nationkey", "n_regionkey").distinct()
    known = customers.join(bounded_broadcast(places, nations.count()), F.col("c_nationkey") == F.col("n_nationkey"))
    key = lambda name: F.col(name).cast("bigint")
    return spent.join(known, F.col("o_custkey") == F.col("c_custkey")).select(
        key("n_regionkey").alias("region"), key("n_nationkey").alias("nation"), key("c_custkey").alias("customer"), "weight"
    )


def split_by_weight(nodes: DataFrame, parents: DataFrame, parents_bound: int | None = None) -> DataFrame:
    """nodes (parent_key, node_key, weight) with _cents, their part of the parent's _cents by weight.

    ``parents`` has (parent_key, _cents); a null key stands for one parent of all. Each part is
    rounded once, and what rounding leaves goes to the largest part, then the lowest key.
    Parts are null where the parent has none or the weights add up to zero. Everything by
    parent is an aggregate, so a parent may have any number of nodes.
    """
    def of_parent(rows: DataFrame, by_parent: DataFrame) -> DataFrame:
        side = bounded_broadcast(by_parent.withColumnRenamed("parent_key", "_parent"), parents_bound)
        return rows.join(side, F.col("parent_key").eqNullSafe(F.col("_parent"))).drop("_parent")

    sums = nodes.groupBy("parent_key").agg(F.sum("weight").cast(INTEGER).alias("_sum"))
    shares = of_parent(of_parent(nodes, sums), parents.withColumnRenamed("_cents", "_total"))
    product = (F.col("_total").cast(INTEGER) * F.col("weight").cast(INTEGER)).cast(INTEGER)
    shares = shares.withColumn("_share", rounded_quotient(product, F.col("_sum")))
    rest = shares.groupBy("parent_key").agg(
        (F.max("_total") - F.sum(F.col("_share").cast("decimal(20,0)"))).cast("decimal(20,0)").alias("_rest"),
        F.min_by("node_key", F.struct(F.col("_share").isNull(), -F.abs("_share"), "node_key")).alias("_takes_rest"),
    )
    corrected = F.col("_share") + F.when(F.col("node_key") == F.col("_takes_rest"), F.col("_rest")).otherwise(0)
    return of_parent(shares, rest).select("parent_key", "node_key", "weight", corrected.cast("decimal(20,0)").alias("_cents"))


def cost_breakdown(weights: DataFrame, cost: Decimal, nations_bound: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(level, node_key, parent_key, weight, amount) for every region, nation and customer of ``weights``.

    ``cost`` is split over the regions, each region's amount over its nations, and each
    nation's over its customers, so that every level adds up to the one above. ``weights``
    is read several times, so it should be stored.
    """
    nobody = F.lit(None).cast("bigint")
    levels: list[tuple[str, Column, str]] = [("region", nobody, "region"), ("nation", F.col("region"), "nation"), ("customer", F.col("nation"), "customer")]
    parents = weights.sparkSession.range(1).select(nobody.alias("parent_key"), F.lit(int(cost * 100)).cast("decimal(20,0)").alias("_cents"))
    parts = []
    for level, parent, node in levels:
        nodes = weights.groupBy(parent.alias("parent_key"), F.col(node).alias("node_key")).agg(F.sum("weight").cast(INTEGER).alias("weight"))
        split = split_by_weight(nodes, parents, nations_bound)
        amount = F.when(F.abs("_cents") < 10**16, F.col("_cents"))
        parents = split.select(F.col("node_key").alias("parent_key"), amount.alias("_cents"))
        money = (F.col("weight") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")
        parts.append(split.select(F.lit(level).alias("level"), "node_key", "parent_key", money.alias("weight"), cents_to_money(amount).alias("amount")))
    return reduce(DataFrame.unionByName, parts)
