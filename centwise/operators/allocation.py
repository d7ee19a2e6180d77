"""Cent-exact allocation of group money totals across weighted events.

For a group with total ``V`` and event weights ``w_i`` (``W`` = sum of the
non-null weights):

1. each weighted event gets the rough share ``r_i = round(V * w_i / W)`` in cents,
   rounded once from the exact quotient (half away from zero, or half to even);
2. the group's rounding error ``V - sum(r_i)`` is added, whole, to the one event
   ranked first by ``|r_i|`` descending, then ``event_time`` (null first), then
   ``id`` (null first), so the group's values sum exactly to ``V``.

Matching: exact repeated rows count once in each table. An event is allocated when
its ``group_no`` is non-null and has exactly one distinct ``total_value`` (null
counting as one) in the groups table. A null weight gives a null value; a null
total, or a weight sum that is null or zero, gives null values for the group; a
value outside decimal(16,2) is null.

Plan shape, chosen for skew: no window is partitioned by group. Per-group facts
(weight sum, residual, residual-taking event) are aggregates, which Spark combines
map-side, so a group holding a third of all events never lands in one task. The
events are shuffled once to drop repeated rows; the per-group tables are joined
back by broadcast when the groups table is small enough to bound them, otherwise
through one shuffle on (group, salt) in which hot groups are spread over several
salts (see :class:`centwise.operators.joins.GroupJoin`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centwise.functions.numeric import (
    HALF_UP,
    cents_to_money,
    scaled_integer,
    share_of_total,
)
from centwise.functions.timefmt import utc_date
from centwise.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_ROWS_PER_SALT,
    SALT,
    GroupJoin,
)

EVENT_COLUMNS = ("id", "event_time", "group_no", "weight")
ALLOCATED_COLUMNS = (*EVENT_COLUMNS, "value")

# A task that drops repeated rows and ranks shares holds about this many events (some 150 MB).
ROWS_PER_TASK = 250_000


def distinct_events(events: DataFrame, events_bound: int | None = None) -> DataFrame:
    """Event rows with exact repeats removed (null equal to null).

    ``events_bound`` is the row count of ``events``, counted here if not given. Events take
    many times more memory than their compressed shuffle files, by whose size Spark merges
    partitions; so a large table is dealt over tasks by its number of rows.
    """
    rows = events.select(*EVENT_COLUMNS)
    tasks = -(-(events.count() if events_bound is None else events_bound) // ROWS_PER_TASK)
    if tasks > events.sparkSession.sparkContext.defaultParallelism:
        rows = rows.repartition(tasks, *EVENT_COLUMNS)
    return rows.distinct()


def group_total_stats(groups: DataFrame) -> DataFrame:
    """Per group_no: row count, distinct totals (null counting as one) and the total if unique."""
    return groups.groupBy("group_no").agg(
        F.count(F.lit(1)).alias("rows"),
        (
            F.count_distinct("total_value")
            + F.max(F.col("total_value").isNull().cast("int"))
        ).alias("distinct_totals"),
        F.max("total_value").alias("total_value"),
    )


def _single_total_stats(groups: DataFrame) -> DataFrame:
    """Per group_no: ``single`` (exactly one distinct total, null counting as one) and ``total_value``.

    Counts, min and max only, so the aggregate runs in a hash table with map-side
    combining: a group has one total when it holds no null and its smallest and
    largest totals agree, or when every total is null.
    """
    stats = groups.groupBy("group_no").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("total_value").alias("_filled"),
        F.min("total_value").alias("_lo"),
        F.max("total_value").alias("total_value"),
    )
    single = ((F.col("_filled") == F.col("_rows")) & (F.col("_lo") == F.col("total_value"))) | (
        F.col("_filled") == 0
    )
    return stats.select("group_no", single.alias("single"), "total_value")


def total_conflicts(groups: DataFrame) -> DataFrame:
    """Per group_no: whether it holds more than one distinct total (null counting as one)."""
    return _single_total_stats(groups).select("group_no", (~F.col("single")).alias("conflicting"))


def unambiguous_totals(groups: DataFrame) -> DataFrame:
    """(group_no, total_value) for groups with exactly one distinct total, null counting as one."""
    stats = _single_total_stats(groups)
    return stats.where(F.col("group_no").isNotNull() & F.col("single")).select("group_no", "total_value")


def _broadcast_bound(groups: DataFrame, groups_bound: int | None) -> int:
    """Upper bound on the number of per-group rows: the groups table's row count."""
    return groups.count() if groups_bound is None else groups_bound


def group_join(
    events: DataFrame,
    counts: DataFrame,
    groups_bound: int,
    events_bound: int | None,
    broadcast_rows: int,
    rows_per_salt: int,
) -> GroupJoin:
    """How distinct events meet per-group tables: broadcast, or a shuffle with hot groups salted.

    ``counts`` holds (group_no, _n): distinct events per group. The raw events' row
    count, which bounds the number of hot groups, is taken only when the join shuffles.
    """
    if groups_bound > broadcast_rows and events_bound is None:
        events_bound = events.count()
    return GroupJoin(
        counts,
        key="group_no",
        groups_bound=groups_bound,
        events_bound=events_bound,
        broadcast_rows=broadcast_rows,
        rows_per_salt=rows_per_salt,
        salt_columns=EVENT_COLUMNS,
    )


def match_events(
    events: DataFrame,
    groups: DataFrame,
    *,
    groups_bound: int | None = None,
    events_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Distinct events of groups with one unambiguous total, with that total attached."""
    bound = _broadcast_bound(groups, groups_bound)
    events_bound = events.count() if events_bound is None else events_bound
    ev = distinct_events(events, events_bound).where(F.col("group_no").isNotNull())
    counts = ev.groupBy("group_no").agg(F.count(F.lit(1)).alias("_n"))
    joins = group_join(events, counts, bound, events_bound, broadcast_rows, rows_per_salt)
    matched = joins.join(joins.salted_events(ev), unambiguous_totals(groups))
    return matched.select(*EVENT_COLUMNS, "total_value")


def _rough_shares(
    events: DataFrame,
    groups: DataFrame,
    rounding: str,
    groups_bound: int,
    events_bound: int | None,
    broadcast_rows: int,
    rows_per_salt: int,
) -> tuple[DataFrame, GroupJoin]:
    """Rough shares in cents with the group join that attached them (reused for the residuals)."""
    events_bound = events.count() if events_bound is None else events_bound
    ev = distinct_events(events, events_bound).where(F.col("group_no").isNotNull())
    stats = ev.groupBy("group_no").agg(
        F.try_sum("weight").alias("total_weight"), F.count(F.lit(1)).alias("_n")
    )
    joins = group_join(events, stats, groups_bound, events_bound, broadcast_rows, rows_per_salt)
    per_group = unambiguous_totals(groups).join(stats, "group_no").select(
        "group_no",
        "total_value",
        "total_weight",
        scaled_integer(F.col("total_value"), 2).alias("_t"),
        scaled_integer(F.col("total_weight"), 4).alias("_d"),
    )
    joined = joins.join(joins.salted_events(ev), per_group)
    weight_units = (F.col("weight") * F.lit(10_000)).cast("bigint")
    share = share_of_total(F.col("_t"), weight_units, F.col("_d"), rounding)
    rough = joined.select(*EVENT_COLUMNS, "total_value", "total_weight", "_t", share.alias("_r"), SALT)
    return rough, joins


def rough_share_frame(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    events_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Matched events with their group's total, weight sum and rough share in cents (``_r``).

    Internal layout shared by every allocation report: the events keep their four
    columns, plus ``total_value``, ``total_weight`` (exact sum, decimal(26,4)),
    ``_t`` (total in cents) and ``_r`` (rough share in cents, bigint).
    """
    bound = _broadcast_bound(groups, groups_bound)
    rough, _ = _rough_shares(events, groups, rounding, bound, events_bound, broadcast_rows, rows_per_salt)
    return rough.drop(SALT)


def _residual_rank() -> Column:
    """Ordering of the residual-taking candidates: smallest first wins."""
    return F.struct(
        F.col("_r").isNull().alias("no_share"),
        (-F.abs(F.col("_r"))).alias("neg_abs_share"),
        F.col("event_time").alias("event_time"),
        F.col("id").alias("id"),
        F.col("weight").alias("weight"),
    )


def residual_frame(rough: DataFrame) -> DataFrame:
    """Per group: total in cents, the rounding error in cents and the event that takes it.

    ``_residual`` is null when the group has no non-null share or a null total.
    """
    target = F.min_by(F.struct("id", "event_time", "weight"), _residual_rank())
    summary = rough.groupBy("group_no").agg(
        F.max("total_value").alias("total_value"),
        F.max("_t").alias("_t"),
        F.sum(F.col("_r").cast("decimal(20,0)")).alias("_sum_r"),
        target.alias("_target"),
    )
    return summary.select(
        "group_no",
        "total_value",
        (F.col("_t") - F.col("_sum_r")).alias("_residual"),
        F.col("_sum_r").isNotNull().alias("_has_share"),
        F.col("_target.id").alias("_tid"),
        F.col("_target.event_time").alias("_ttime"),
        F.col("_target.weight").alias("_tweight"),
    )


def _allocation_stages(
    events: DataFrame,
    groups: DataFrame,
    rounding: str,
    groups_bound: int | None,
    broadcast_rows: int,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rough shares, the per-group residual summary and the final frame, sharing one plan.

    The residuals are attached through the same group join as the totals, so when
    the events are shuffled they are shuffled once, on (group_no, salt).
    """
    bound = _broadcast_bound(groups, groups_bound)
    rough, joins = _rough_shares(events, groups, rounding, bound, events_bound, broadcast_rows, rows_per_salt)
    summary = residual_frame(rough)
    residuals = summary.where(
        F.col("_has_share") & F.col("_residual").isNotNull() & (F.col("_residual") != 0)
    ).select("group_no", "_residual", "_tid", "_ttime", "_tweight")
    joined = joins.join(rough, residuals, "left")
    is_target = (
        F.col("_residual").isNotNull()
        & F.col("_r").isNotNull()
        & F.col("id").eqNullSafe(F.col("_tid"))
        & F.col("event_time").eqNullSafe(F.col("_ttime"))
        & F.col("weight").eqNullSafe(F.col("_tweight"))
    )
    final_cents = F.when(is_target, F.col("_r") + F.col("_residual")).otherwise(F.col("_r"))
    frame = joined.select(
        *EVENT_COLUMNS,
        "total_value",
        "total_weight",
        cents_to_money(F.col("_r")).alias("rough"),
        cents_to_money(final_cents).alias("value"),
        is_target.alias("corrected"),
    )
    return rough.drop(SALT), summary, frame


def allocation_frame(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Allocated events with their rough share, final value and group facts.

    Columns: id, event_time, group_no, weight, total_value, total_weight,
    rough (decimal(16,2)), value (decimal(16,2)), corrected (boolean).
    """
    return _allocation_stages(
        events, groups, rounding, groups_bound, broadcast_rows, events_bound, rows_per_salt
    )[2]


def allocate(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Split each group's total over its events by weight so values sum exactly to the total.

    Returns id, event_time, group_no, weight, value (decimal(16,2)).
    """
    frame = allocation_frame(
        events,
        groups,
        rounding,
        groups_bound=groups_bound,
        broadcast_rows=broadcast_rows,
        events_bound=events_bound,
        rows_per_salt=rows_per_salt,
    )
    return frame.select(*ALLOCATED_COLUMNS)


def allocate_rough(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Each allocated event's rounded proportional share, before residual correction."""
    rough = rough_share_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    return rough.select(*EVENT_COLUMNS, cents_to_money(F.col("_r")).alias("value"))


def allocation_residuals(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Groups whose rough shares miss the total: the gap and the event that absorbs it."""
    rough = rough_share_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    res = residual_frame(rough)
    return res.where(
        F.col("_has_share") & F.col("_residual").isNotNull() & (F.col("_residual") != 0)
    ).select(
        "group_no",
        "total_value",
        cents_to_money(F.col("_residual"), precision=18).alias("rounding_error"),
        F.col("_tid").alias("id"),
    )


def largest_share_events(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Per group with a non-null share: the event ranked first by |share|, time, id."""
    rough = rough_share_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    return residual_frame(rough).where(F.col("_has_share")).select(
        "group_no", F.col("_tid").alias("id")
    )


def control_totals_from_detail(events: DataFrame, groups: DataFrame, detail: DataFrame) -> DataFrame:
    """One row of counts and money totals from the inputs and an allocation detail frame.

    ``detail`` has the layout of :func:`allocation_frame` (it may be a stored copy)
    and is read once: one per-group aggregate gives each group's rough sum, final sum,
    row count and residual (its total minus the sum of its non-null rough shares),
    and the global figures add those up. The inputs contribute through a tagged
    union, so the report needs no join between one-row results.
    """
    money = "decimal(38,2)"
    per_group = detail.groupBy("group_no").agg(
        F.max("total_value").alias("_v"),
        F.sum("rough").alias("_rough"),
        F.sum("value").alias("_final"),
        F.count(F.lit(1)).alias("_rows"),
    )
    missing = F.col("_v") - F.col("_rough")
    residual = F.when(missing != 0, missing)
    stages = (
        events.select(
            F.lit("in_event").alias("_stage"),
            *[F.lit(None).cast(money).alias(c) for c in ("_group_total", "_rough", "_final", "_residual")],
            F.lit(0).cast("bigint").alias("_rows"),
        )
        .unionByName(
            groups.select(
                F.lit("in_group").alias("_stage"),
                F.col("total_value").cast(money).alias("_group_total"),
                *[F.lit(None).cast(money).alias(c) for c in ("_rough", "_final", "_residual")],
                F.lit(0).cast("bigint").alias("_rows"),
            )
        )
        .unionByName(
            per_group.select(
                F.lit("allocated").alias("_stage"),
                F.lit(None).cast(money).alias("_group_total"),
                F.col("_rough").cast(money).alias("_rough"),
                F.col("_final").cast(money).alias("_final"),
                residual.cast(money).alias("_residual"),
                F.col("_rows").cast("bigint").alias("_rows"),
            )
        )
    )
    return stages.agg(
        F.count(F.when(F.col("_stage") == "in_event", F.lit(1))).alias("input_events"),
        F.sum("_group_total").cast(money).alias("input_groups_total"),
        F.sum("_rough").cast(money).alias("rough_total"),
        F.sum("_residual").cast(money).alias("residual_total"),
        F.sum("_final").cast(money).alias("allocated_total"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("output_events"),
    )


def control_totals(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """One row of counts and money totals for the allocation's input, rough and final stages."""
    detail = allocation_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    return control_totals_from_detail(events, groups, detail)


def allocation_audit(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Per group: do the values add up to the total, and was at most one event corrected?"""
    frame = allocation_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    per_group = frame.groupBy("group_no").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("total_value").alias("total_value"),
        F.sum("value").cast("decimal(38,2)").alias("allocated_sum"),
        F.count(F.when(~F.col("value").eqNullSafe(F.col("rough")), F.lit(1))).alias("corrected_rows"),
    )
    balanced = F.coalesce(F.col("allocated_sum") == F.col("total_value"), F.lit(False))
    return per_group.select(
        "group_no", "events", "total_value", "allocated_sum", "corrected_rows", balanced.alias("balanced")
    )


def allocation_group_summary(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """One row per allocated group: inputs, rough and final sums, the rounding error and who took it.

    Columns: group_no, events, total_value, total_weight, rough_total,
    rounding_error (total minus the rough sum, null when there is no share),
    corrected_id (the event that took a non-zero error, else null), allocated_total.
    """
    frame = allocation_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    per_group = frame.groupBy("group_no").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("total_value").alias("total_value"),
        F.max("total_weight").cast("decimal(26,4)").alias("total_weight"),
        F.sum("rough").cast("decimal(38,2)").alias("rough_total"),
        F.max(F.when(F.col("corrected"), F.col("id"))).alias("corrected_id"),
        F.sum("value").cast("decimal(38,2)").alias("allocated_total"),
    )
    error = (F.col("total_value") - F.col("rough_total")).cast("decimal(38,2)")
    return per_group.select(
        "group_no",
        "events",
        "total_value",
        "total_weight",
        "rough_total",
        error.alias("rounding_error"),
        "corrected_id",
        "allocated_total",
    )


def residual_sign_flips(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Events whose value changed sign (-1, 0, 1) when the group's residual was added."""
    frame = allocation_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    flipped = (
        F.col("rough").isNotNull()
        & F.col("value").isNotNull()
        & (F.signum(F.col("rough")) != F.signum(F.col("value")))
    )
    return frame.where(flipped).select(
        "id", "group_no", F.col("rough").alias("rough_value"), "value"
    )


def unallocatable_groups(
    events: DataFrame,
    groups: DataFrame,
    rounding: str = HALF_UP,
    *,
    groups_bound: int | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    events_bound: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Matched groups whose every allocated value is null, with the first cause that applies.

    Causes in order: 'null_total', 'no_weights', 'zero_weight_sum'; a group whose
    shares all fall outside decimal(16,2) is reported as 'out_of_range'.
    """
    frame = allocation_frame(
        events, groups, rounding, groups_bound=groups_bound, broadcast_rows=broadcast_rows,
        events_bound=events_bound, rows_per_salt=rows_per_salt,
    )
    per_group = frame.groupBy("group_no").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("value").alias("_values"),
        F.count("total_value").alias("_totals"),
        F.count("weight").alias("_weights"),
        F.max("total_weight").alias("_weight_sum"),
    )
    reason = (
        F.when(F.col("_totals") == 0, F.lit("null_total"))
        .when(F.col("_weights") == 0, F.lit("no_weights"))
        .when(F.col("_weight_sum") == 0, F.lit("zero_weight_sum"))
        .otherwise(F.lit("out_of_range"))
    )
    return per_group.where(F.col("_values") == 0).select("group_no", reason.alias("reason"), "events")


def allocated_value_by_day(allocated: DataFrame) -> DataFrame:
    """Allocated money per UTC calendar day of event_time (null time gives a null day)."""
    return allocated.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("value").cast("decimal(38,2)").alias("value_total"),
    )


def allocation_changes(events: DataFrame, groups: DataFrame, cutoff: str, *, groups_bound: int | None = None) -> DataFrame:
    """What the allocation of all events adds to, or changes in, that of the events before ``cutoff``.

    ``cutoff`` is a time with its offset, like ``2026-04-14T00:00:00Z``. Rows are 'new'
    (no time, or not before the cutoff) or 'changed' (another value, since others joined
    the group). Only groups with new events are allocated again.
    """
    bound = _broadcast_bound(groups, groups_bound)
    is_earlier = F.coalesce(F.col("event_time") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    touched = groups.join(events.where(~is_earlier).select("group_no").distinct(), "group_no", "left_semi")
    earlier = allocate(events.where(is_earlier), touched, groups_bound=bound)
    both = allocate(events, touched, groups_bound=bound).join(
        earlier.select("id", F.col("value").alias("earlier_value")), "id", "left"
    )
    kind = F.when(~is_earlier, "new").when(~F.col("value").eqNullSafe(F.col("earlier_value")), "changed")
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(*EVENT_COLUMNS, "earlier_value", "value", "kind")
