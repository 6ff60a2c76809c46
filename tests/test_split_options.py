"""Opt-in handling of repeated and future-dated split rows."""

from __future__ import annotations

import datetime as dt

from barforge.operators import splits as split_ops

SCHEMA = "ticker string, execution_date string, split_to double, split_from double"


def _raw(spark):
    # made-up split feed: one event delivered twice, one split dated after the data
    return spark.createDataFrame(
        [("AAA", "2024-03-11", 2.0, 1.0), ("AAA", "2024-03-11", 2.0, 1.0), ("AAA", "2025-02-03", 4.0, 1.0),
         ("BBB", "2024-05-01", 1.0, 10.0)],
        SCHEMA,
    )


def _factor_of(factors, ticker, change_dt):
    (row,) = [r for r in factors.collect() if r.ticker == ticker and r.change_dt == change_dt]
    return row.post_factor


def test_repeats_compound_by_default(spark):
    f = split_ops.split_factors(split_ops.clean_splits(_raw(spark)))
    assert _factor_of(f, "AAA", dt.date(2024, 3, 11)) == 0.25 * 0.25


def test_distinct_and_as_of(spark):
    clean = split_ops.clean_splits(_raw(spark), distinct=True, as_of="2024-12-31")
    assert sorted((r.ticker, str(r.date)) for r in clean.collect()) == [("AAA", "2024-03-11"), ("BBB", "2024-05-01")]
    f = split_ops.split_factors(clean)
    assert _factor_of(f, "AAA", dt.date(2024, 3, 11)) == 0.5
    assert _factor_of(f, "BBB", dt.date(2024, 5, 1)) == 10.0
