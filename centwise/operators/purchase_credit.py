"""Each purchase's value credited to the events that led up to it, exact to the cent."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.functions.numeric import cents_to_money
from centwise.operators.custom import flat_map_groups

PURCHASE = "purchase"


def credit_equally(events: Iterator[dict]) -> Iterator[dict]:
    """Credit each purchase in equal parts to the user's other events since the purchase before.

    The first of them also takes what rounding leaves. A purchase that no event led up to
    keeps its value. Only the events since the last purchase are held.
    """
    touches: list[tuple] = []
    for event in events:
        if event["event_type"] != PURCHASE:
            touches.append((event["event_id"], event["event_type"]))
            continue
        total, n = event["cents"], len(touches) or 1
        share = None if total is None else (2 * abs(total) + n) // (2 * n) * (1 if total > 0 else -1)
        for i, (event_id, event_type) in enumerate(touches or [(None, None)]):
            cents = share if total is None or i else total - share * (n - 1)
            yield {"user_id": event["user_id"], "purchase_id": event["event_id"], "event_id": event_id, "event_type": event_type, "cents": cents}
        touches = []


def purchase_credit(events: DataFrame, credit: Callable[[Iterator[dict]], Iterable[dict]] = credit_equally) -> DataFrame:
    """(user_id, purchase_id, event_id, event_type, value): what each event is credited with for a purchase.

    ``credit`` gets all events of one user in order, each with its value in ``cents``, and
    gives the rows to return, so other rules of attribution can take its place. Events are
    streamed to it: a user may have any number of them, but one task handles them all.
    Repeated rows count once; rows without a user or time are left out. At equal times
    purchases come last.
    """
    value = F.when(F.abs("value") < float("inf"), F.col("value"))  # NaN counts as larger
    known = events.where("user_id is not null and ts is not null").withColumn("value", value).distinct()
    cents = (F.col("value").try_cast("decimal(16,2)") * 100).cast("bigint")
    first = F.asc_nulls_first
    found = flat_map_groups(
        known.select("event_id", "ts", "user_id", "event_type", "value", cents.alias("cents")),
        ["user_id"], credit, "user_id bigint, purchase_id bigint, event_id bigint, event_type string, cents bigint",
        order=(F.col("ts"), F.coalesce(F.col("event_type") == PURCHASE, F.lit(False)), first("event_id"), first("event_type"), first("value")),
    )
    return found.select("user_id", "purchase_id", "event_id", "event_type", cents_to_money(F.col("cents")).alias("value"))
