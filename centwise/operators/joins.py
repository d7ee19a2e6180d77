"""Join helpers: broadcasting only sides whose size is proven small.

A side is broadcast when a caller-supplied upper bound on its row count is within
``max_rows``; otherwise the join is left to the planner, which picks a sort-merge
join (split by adaptive execution when a key is skewed) or a broadcast measured
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-group tables hold a key and a few numbers (under ~100 bytes a row), so this
# many rows stays well inside a broadcast's memory budget on every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

# A group with more distinct events than this is split over several tasks when it
# has to be shuffled by its key; a large table is dealt over tasks of about as many.
DEFAULT_ROWS_PER_SALT = 250_000


def bounded_broadcast(side: DataFrame, row_bound: int | None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast when ``row_bound`` proves it has at most ``max_rows`` rows."""
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(side)
    return side


def lookup_with_default(
    rows: DataFrame,
    lookup: DataFrame,
    *,
    key: str,
    value: str,
    default_key: str = "default",
    out: str | None = None,
    matched_flag: str | None = None,
    lookup_bound: int | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Attach ``lookup[value]`` for each row's ``key``; unknown or null keys get the default entry.

    Keys match exactly (case and white space count). The default entry is the
    lookup row whose key equals ``default_key``. The lookup table is broadcast when
    ``lookup_bound`` (its row count) is small, so the rows are never shuffled. A larger
    one is joined by key and salt: keys with more than ``rows_per_salt`` rows are spread
    over several tasks, and rows without a key are not shuffled at all.
    """
    out = out or value
    if lookup_bound is None:
        lookup_bound = lookup.count()
    entries = lookup.select(F.col(key).alias("_lk_key"), F.col(value).alias("_lk_exact"))
    if lookup_bound <= max_rows:
        joined = rows.join(F.broadcast(entries), rows[key] == F.col("_lk_key"), "left")
    else:
        joined = _salted_lookup(rows, entries, key, lookup_bound, max_rows, rows_per_salt)
    fallback = F.broadcast(
        lookup.where(F.col(key) == F.lit(default_key)).select(F.col(key).alias("_lk_default_key"), F.col(value).alias("_lk_default"))
    )
    joined = joined.withColumn("_lk_default_ref", F.lit(default_key)).join(fallback, F.col("_lk_default_ref") == F.col("_lk_default_key"), "left")
    found = F.col("_lk_key").isNotNull()
    result = joined.withColumn(out, F.when(found, F.col("_lk_exact")).otherwise(F.col("_lk_default")))
    if matched_flag:
        result = result.withColumn(matched_flag, found)
    return result.drop("_lk_key", "_lk_exact", "_lk_default_ref", "_lk_default_key", "_lk_default")


def _salted_lookup(rows: DataFrame, entries: DataFrame, key: str, lookup_bound: int, max_rows: int, rows_per_salt: int) -> DataFrame:
    """The rows with _lk_key and _lk_exact, null where no entry has their key."""
    keyed = rows.where(F.col(key).isNotNull())
    joins = GroupJoin(
        keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")),
        key=key,
        groups_bound=lookup_bound,
        events_bound=rows.count(),
        broadcast_rows=max_rows,
        rows_per_salt=rows_per_salt,
        salt_columns=tuple(f.name for f in rows.schema if "map<" not in f.dataType.simpleString()),
    )
    found = joins.join(joins.salted_events(keyed), entries.select(F.col("_lk_key").alias(key), "_lk_key", "_lk_exact"), "left")
    without = rows.where(F.col(key).isNull()).select(
        *rows.columns, *(F.lit(None).cast(entries.schema[c].dataType).alias(c) for c in entries.columns)
    )
    return found.select(*rows.columns, *entries.columns).unionByName(without)



SALT = "_salt"


class GroupJoin:
    """Joins of a large event table to per-group tables, safe when one group is huge.

    When the per-group tables are provably small they are broadcast and the events
    never move. Otherwise the join is a shuffle on (key, salt): groups with more
    than ``rows_per_salt`` events ("hot" groups, at most events/rows_per_salt of
    them, so they are broadcast) spread their events over several salts chosen by
    a hash of the row, and every per-group table is replicated once per salt of its
    group. All joins made through one GroupJoin share that partitioning, so the
    events are shuffled once however many per-group tables are attached. Events take
    many times more memory than their compressed shuffle files, so the number of tasks
    follows from the number of events.
    """

    def __init__(
        self,
        counts: DataFrame,
        *,
        key: str,
        groups_bound: int,
        events_bound: int | None,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
        salt_columns: tuple[str, ...],
        max_hot_keys: int = DEFAULT_BROADCAST_ROWS,
    ) -> None:
        """``counts`` holds (key, _n): distinct events per key; ``salt_columns`` pick a row's salt."""
        if not salt_columns:
            raise ValueError("salting needs columns to hash, so a retried task picks the same salts")
        self.key = key
        self.broadcast = groups_bound <= broadcast_rows
        self.salt_columns = salt_columns
        self.hot = None
        self.tasks = 0
        if not self.broadcast:
            if events_bound is None:
                raise ValueError("a shuffled group join needs an upper bound on the number of events")
            # Never more hot groups than can be broadcast: at most events_bound / per_salt.
            per_salt = max(rows_per_salt, -(-events_bound // max(max_hot_keys, 1)))
            self.tasks = -(-events_bound // rows_per_salt)
            self.hot = F.broadcast(
                counts.where(F.col("_n") > F.lit(per_salt)).select(
                    F.col(key).alias("_hot_key"), F.ceil(F.col("_n") / F.lit(per_salt)).cast("int").alias("_salts")
                )
            )

    def salted_events(self, events: DataFrame) -> DataFrame:
        """The events with their salt (0 unless their group is hot)."""
        if self.broadcast:
            return events.withColumn(SALT, F.lit(0))
        hashed = F.xxhash64(*[F.col(c) for c in self.salt_columns])
        joined = events.join(self.hot, events[self.key] == F.col("_hot_key"), "left")
        salt = F.when(F.col("_salts").isNotNull(), F.pmod(hashed, F.col("_salts"))).otherwise(F.lit(0))
        salted = joined.withColumn(SALT, salt.cast("int")).drop("_hot_key", "_salts")
        if self.tasks > events.sparkSession.sparkContext.defaultParallelism:
            salted = salted.repartition(self.tasks, self.key, SALT)
        return salted

    def side(self, per_group: DataFrame) -> DataFrame:
        """A per-group table ready to join salted events on (key, salt)."""
        if self.broadcast:
            return F.broadcast(per_group.withColumn(SALT, F.lit(0)))
        joined = per_group.join(self.hot, per_group[self.key] == F.col("_hot_key"), "left")
        salts = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1))
        return joined.withColumn(SALT, F.explode(salts)).drop("_hot_key", "_salts")

    def join(self, salted_events: DataFrame, per_group: DataFrame, how: str = "inner") -> DataFrame:
        return salted_events.join(self.side(per_group), [self.key, SALT], how)
