"""Random small inputs against a brute-force allocation written with exact fractions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from centwise.functions.numeric import HALF_EVEN, HALF_UP
from centwise.operators import allocation as alloc
from centwise.operators.allocation_per_group import allocate_per_group
from centwise.sources.tables import EVENTS_SCHEMA, GROUPS_SCHEMA

T0 = dt.datetime(2026, 4, 1)
MAX_CENTS = 10**16 - 1


def round_fraction(x: Fraction, rounding: str) -> int:
    sign = -1 if x < 0 else 1
    q, rem = divmod(abs(x.numerator), x.denominator)
    twice = 2 * rem
    if twice > x.denominator or (twice == x.denominator and (rounding == HALF_UP or q % 2 == 1)):
        q += 1
    return sign * q


def brute_force(events, groups, rounding):
    """Expected (id, value) pairs: the allocation rule applied directly, row by row."""
    rows = sorted(set(events), key=repr)
    totals: dict = {}
    for g, v in set(groups):
        totals.setdefault(g, set()).add(v)
    result = []
    for g in {r[2] for r in rows if r[2] is not None}:
        if len(totals.get(g, ())) != 1:
            continue
        (total,) = totals[g]
        members = [r for r in rows if r[2] == g]
        weights = [r[3] for r in members if r[3] is not None]
        w_sum = sum(weights) if weights else None
        shares = {}
        for r in members:
            if total is None or r[3] is None or not w_sum:
                shares[r] = None
                continue
            cents = round_fraction(Fraction(total) * 100 * Fraction(r[3]) / Fraction(w_sum), rounding)
            shares[r] = cents if abs(cents) <= MAX_CENTS else None
        valid = [r for r in members if shares[r] is not None]
        target = None
        if valid and total is not None:
            def key(r):
                t, i, w = r[1], r[0], r[3]
                return (-abs(shares[r]), t is not None, t or T0, i is not None, i or 0, w)
            target = min(valid, key=key)
            residual = int(total * 100) - sum(shares[r] for r in valid)
        for r in members:
            cents = shares[r]
            if r is target and cents is not None:
                cents += residual
                if abs(cents) > MAX_CENTS:
                    cents = None
            result.append((r[0], r[1], r[2], r[3], None if cents is None else Decimal(cents) / 100))
    return sorted(result, key=repr)


weights = st.one_of(
    st.none(),
    st.sampled_from([Decimal(0), Decimal(1), Decimal(-1), Decimal("2.5"), Decimal("0.0001"), Decimal("33")]),
    st.decimals(min_value=-50, max_value=100, places=4, allow_nan=False, allow_infinity=False),
)
events_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=12),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3).map(lambda s: T0 + dt.timedelta(seconds=s))),
        st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
        weights,
    ),
    min_size=0,
    max_size=14,
)
groups_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=5),
        st.one_of(st.none(), st.decimals(min_value=-500, max_value=500, places=2, allow_nan=False, allow_infinity=False)),
    ),
    max_size=6,
)


def unique_ids(events):
    """Give each distinct row its own id, keeping exact repeats as repeats (as the table promises)."""
    ids: dict = {}
    return [(ids.setdefault(r[1:], len(ids) + 1), *r[1:]) for r in events]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(events_strategy, groups_strategy, st.sampled_from([HALF_UP, HALF_EVEN]))
def test_matches_brute_force(spark, events, groups, rounding):
    events = unique_ids(events)
    ev = spark.createDataFrame(events, EVENTS_SCHEMA)
    gr = spark.createDataFrame(groups, GROUPS_SCHEMA)
    want = brute_force(events, groups, rounding)
    got = sorted((tuple(r) for r in alloc.allocate(ev, gr, rounding).collect()), key=repr)
    assert got == want
    per_group = sorted((tuple(r) for r in allocate_per_group(ev, gr, rounding).collect()), key=repr)
    assert per_group == want
