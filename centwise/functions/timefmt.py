"""Time-zone-independent conversions between instants and UTC text or dates.

Spark renders timestamps in the session time zone. These helpers work on epoch
seconds instead, so the result never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounding down (fractions dropped)."""
    micros = F.unix_micros(ts.cast("timestamp"))
    return F.call_function("div", micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    secs = epoch_seconds(ts)
    days = F.call_function("div", secs - F.pmod(secs, F.lit(_SECONDS_PER_DAY)), F.lit(_SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as 'YYYY-MM-DDTHH:MM:SS+00:00' in UTC; fractions of a second are dropped."""
    secs = epoch_seconds(ts)
    of_day = F.pmod(secs, F.lit(_SECONDS_PER_DAY))
    hh = F.lpad(F.call_function("div", of_day, F.lit(3600)).cast("string"), 2, "0")
    mm = F.lpad(F.call_function("div", F.pmod(of_day, F.lit(3600)), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(of_day, F.lit(60)).cast("string"), 2, "0")
    day = utc_date(ts).cast("string")
    return F.when(
        ts.isNotNull(), F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("+00:00"))
    )
