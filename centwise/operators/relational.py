"""General table operators: reconciliation of two results, tagged unions, first rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def reconcile(a: DataFrame, b: DataFrame, a_only: str = "left_only", b_only: str = "right_only") -> DataFrame:
    """Distinct rows present in only one of two results, tagged with the side holding them.

    Rows are compared over all columns, positionally, with null equal to null
    (``EXCEPT DISTINCT``), so repeated rows count once. Both results are read in full.
    Each side is de-duplicated first, which collapses copies of a row in every task
    before anything is shuffled; the anti-joins then reuse that partitioning.
    """
    a_rows, b_rows = a.distinct(), b.distinct()
    left = a_rows.subtract(b_rows).select(F.lit(a_only).alias("side"), *a.columns)
    right = b_rows.subtract(a_rows).select(F.lit(b_only).alias("side"), *b.columns)
    return left.unionByName(right)


def union_all(pieces: list[DataFrame], schema: StructType | None = None) -> DataFrame:
    """Concatenate pieces by column name, keeping duplicates; no pieces gives an empty table."""
    if not pieces:
        if schema is None:
            raise ValueError("an empty union needs a schema")
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], schema)
    return reduce(lambda x, y: x.unionByName(y), pieces)


def first_rows_ranked(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n.

    The limit runs as a distributed top-n (each task keeps at most ``n`` rows), so
    only ``n`` rows per task ever move; the numbering runs over those ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)
