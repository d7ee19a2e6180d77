"""The allocation computed by one call per group over the group's ordered event list.

Each group is handed whole to one Python call (``groupBy(...).applyInArrow``),
with its events ordered by event_time (null first), id and weight. The call streams the
group as Arrow batches and holds back only the current residual-taking candidate,
so even the hottest group is processed in bounded memory: every other row is
emitted as soon as its batch is done, and the candidate is emitted last, with the
group's rounding error added.

Shares are computed with whole numbers (cents times ten-thousandths of weight), so the result is exact and equals the column-expression method row for row. The
group's weight sum is an aggregate Spark computes beforehand with map-side
combining and attaches to every row; it is needed before the first share.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centwise.functions.numeric import HALF_EVEN, HALF_UP, MAX_CENTS, ROUNDING_MODES, cents_to_money, scaled_integer
from centwise.operators.allocation import (
    ALLOCATED_COLUMNS,
    EVENT_COLUMNS,
    _broadcast_bound,
    distinct_events,
    group_join,
    unambiguous_totals,
)
from centwise.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_ROWS_PER_SALT

_OUTPUT_SCHEMA = "id bigint, event_time timestamp, group_no bigint, weight decimal(16,4), value_cents bigint"


def share_cents(numer: int, denom: int, half_even: bool) -> int | None:
    """round(numer / denom) exactly; None when beyond decimal(16,2) in cents."""
    an, ad = abs(numer), abs(denom)
    if half_even:
        q, rem = divmod(an, ad)
        if 2 * rem > ad or (2 * rem == ad and q % 2 == 1):
            q += 1
    else:
        q = (2 * an + ad) // (2 * ad)
    if q > MAX_CENTS:
        return None
    return -q if (numer < 0) != (denom < 0) else q


_UTC_MICROS = pa.timestamp("us", tz="UTC")


def _batch_with_values(batch: pa.RecordBatch, cents: pa.Array) -> pa.RecordBatch:
    """The batch's event columns plus ``value_cents``.

    Timestamps arrive labelled with the session time zone and must leave labelled
    UTC; relabelling keeps the instant unchanged.
    """
    columns = [batch.column(c) for c in EVENT_COLUMNS]
    columns[EVENT_COLUMNS.index("event_time")] = columns[EVENT_COLUMNS.index("event_time")].cast(_UTC_MICROS)
    return pa.RecordBatch.from_arrays(
        columns + [cents],
        names=[*EVENT_COLUMNS, "value_cents"],
    )


def _optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


# Products of magnitudes below this bound stay exact in 64-bit integers, with room
# to double them and add the denominator.
_INT64_PRODUCT_BOUND = 2**61


def _batch_shares(total: int, denom: int, weights: pa.Array, half_even: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rounded shares of one batch, and which rows have one; in 64-bit integers when the magnitudes allow."""
    valid = weights.is_valid().to_numpy(zero_copy_only=False)
    w = weights.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    if abs(total) * int(np.abs(w).max()) < _INT64_PRODUCT_BOUND and abs(denom) < _INT64_PRODUCT_BOUND:
        n = w * np.int64(total)
        an = np.abs(n)
        ad = np.int64(abs(denom))
        if half_even:
            q, rem = np.divmod(an, ad)
            q = q + ((2 * rem > ad) | ((2 * rem == ad) & (q % 2 == 1)))
        else:
            q = (2 * an + ad) // (2 * ad)
        return np.where((n < 0) != (denom < 0), -q, q), valid & (q <= MAX_CENTS)
    exact = [share_cents(total * x, denom, half_even) if ok else None for x, ok in zip(w.tolist(), valid.tolist())]
    return np.array([s or 0 for s in exact], np.int64), np.array([s is not None for s in exact])


def _exact_sum(values: np.ndarray) -> int:
    """The sum of 64-bit integers, which may be larger than they are."""
    high, low = np.divmod(values, 10**8)
    return int(high.sum()) * 10**8 + int(low.sum())


def allocate_group_stream(batches: Iterator[pa.RecordBatch], half_even: bool) -> Iterator[pa.RecordBatch]:
    """Allocate one group, streamed batch by batch; yields the group's rows with ``value_cents``.

    Rows come in the order in which they take the rounding error if their shares are
    equally large, so the first of the largest shares takes it.
    """
    held: pa.RecordBatch | None = None
    held_share = share_sum = 0
    total = denom = None
    first = True
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if first:
            total = _optional_int(batch.column("_t")[0].as_py())
            denom = _optional_int(batch.column("_d")[0].as_py())
            first = False
        if total is None or not denom:
            shares, has_share = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, bool)
        else:
            shares, has_share = _batch_shares(total, denom, batch.column("_w"), half_even)
        share_sum += _exact_sum(shares[has_share])
        largest = int(np.where(has_share, np.abs(shares), -1).argmax())
        rest = np.arange(batch.num_rows)
        if has_share[largest] and (held is None or abs(int(shares[largest])) > abs(held_share)):
            if held is not None:
                yield _batch_with_values(held, pa.array([held_share], pa.int64()))
            held, held_share = batch.slice(largest, 1), int(shares[largest])
            rest = np.delete(rest, largest)
        if len(rest):
            yield _batch_with_values(batch.take(pa.array(rest)), pa.array(shares[rest], pa.int64(), mask=~has_share[rest]))
    if held is not None:
        value = held_share + total - share_sum
        yield _batch_with_values(held, pa.array([value if abs(value) <= MAX_CENTS else None], pa.int64()))


def _ship_by_value() -> None:
    """Let Python workers run this module's functions without the package installed.

    The functions are pickled with their code instead of by import path; a
    deployment that installs the package on every executor works the same way.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _group_function(half_even: bool):
    def allocate_one_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from allocate_group_stream(batches, half_even)

    return allocate_one_group


def allocate_per_group(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    group_batches: int = 1,
    groups_bound: int | None = None,
    events_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Allocate each group's total by one call per group over its ordered event list.

    ``group_batches`` > 1 prepares and allocates the groups in that many disjoint
    hash buckets, one after another in the plan, then concatenates the results;
    the output is the same either way.
    """
    if rounding not in ROUNDING_MODES:
        raise ValueError(f"rounding must be one of {ROUNDING_MODES}, got {rounding!r}")
    if group_batches < 1:
        raise ValueError("group_batches must be at least 1")
    bound = _broadcast_bound(groups, groups_bound)
    events_bound = events.count() if events_bound is None else events_bound
    ev = distinct_events(events, events_bound).where(F.col("group_no").isNotNull())
    weight_sums = ev.groupBy("group_no").agg(
        F.try_sum("weight").alias("_weight_sum"), F.count(F.lit(1)).alias("_n")
    )
    per_group = unambiguous_totals(groups).join(weight_sums, "group_no").select(
        "group_no",
        scaled_integer(F.col("total_value"), 2).cast("string").alias("_t"),
        scaled_integer(F.col("_weight_sum"), 4).cast("string").alias("_d"),
    )
    joins = group_join(events, weight_sums, bound, events_bound, broadcast_rows, rows_per_salt)
    prepared = joins.join(joins.salted_events(ev), per_group).select(
        *EVENT_COLUMNS, "_t", "_d", scaled_integer(F.col("weight"), 4).cast("bigint").alias("_w")
    )
    _ship_by_value()
    fn = _group_function(rounding == HALF_EVEN)

    def allocate_bucket(part: DataFrame) -> DataFrame:
        ordered = part.repartition("group_no").sortWithinPartitions(
            "group_no", F.asc_nulls_first("event_time"), F.asc_nulls_first("id"), F.asc_nulls_first("weight")
        )
        return ordered.groupBy("group_no").applyInArrow(fn, schema=_OUTPUT_SCHEMA)

    if group_batches == 1:
        raw = allocate_bucket(prepared)
    else:
        bucket = F.pmod(F.xxhash64("group_no"), F.lit(group_batches))
        pieces = [allocate_bucket(prepared.where(bucket == b)) for b in range(group_batches)]
        raw = pieces[0]
        for piece in pieces[1:]:
            raw = raw.unionByName(piece)
    return raw.select(*EVENT_COLUMNS, cents_to_money(F.col("value_cents")).alias("value")).select(
        *ALLOCATED_COLUMNS
    )
