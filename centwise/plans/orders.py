"""Jobs over orders and purchases: what they are worth to suppliers, customers and the events before them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from centwise.operators import cost_breakdown as breakdown
from centwise.operators import purchase_credit as credit
from centwise.operators import supplier_totals
from centwise.session import fresh_path
from centwise.sources.tables import read_table


def order_totals_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's total credited to its suppliers, to the cent."""
    return supplier_totals.order_totals_by_supplier(
        read_table(spark, tables_dir, "orders"), read_table(spark, tables_dir, "lineitem")
    )


def cost_breakdown(spark: SparkSession, tables_dir: str, cost: Decimal = Decimal("1000000.00")) -> DataFrame:
    """A cost spread over regions, their nations and their customers by the value of their orders."""
    orders, customers, nations, regions = (read_table(spark, tables_dir, name) for name in ("orders", "customer", "nation", "region"))
    path = fresh_path(spark, "customer-weights")
    breakdown.customer_weights(orders, customers, nations, regions).write.parquet(path)
    return breakdown.cost_breakdown(spark.read.parquet(path), cost, nations.count())


def purchase_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase's value credited to the user's events since their purchase before."""
    return credit.purchase_credit(read_table(spark, tables_dir, "events"))
