"""The full validation run agrees with the single checks it gathers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barforge.plans import report, validate

AS_OF = dt.date(2025, 1, 10)


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _metrics(rows, group):
    return {r["metric"]: (r["value"], r["text"]) for r in rows if r["group"] == group}


def test_long_table_matches_single_checks(spark, folder):
    rows = report.validate_dataset(spark, folder, AS_OF).collect()
    groups = {r["group"] for r in rows}
    assert groups == {
        "file_completeness", "date_coverage", "minute_integrity", "data_consistency", "volume_integrity",
        "price_sanity", "ticker_coverage", "trading_hours", "data_freshness", "verdict",
    }
    vol = validate.volume_integrity(spark, folder).first().asDict()
    got = _metrics(rows, "volume_integrity")
    for k, v in vol.items():
        assert got[k][0] == pytest.approx(float(v)), k
    cov = validate.date_coverage(spark, folder, AS_OF).first().asDict()
    got = _metrics(rows, "date_coverage")
    for k, v in cov.items():
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            assert got[k][0] == pytest.approx(float(v)), k
    verdict = validate.health_verdict(spark, folder, AS_OF).first()
    (text,) = [r["text"] for r in rows if r["group"] == "verdict"]
    assert text.split(";")[0] == verdict["overall_status"]


def test_nested_report_is_one_row_with_bounded_findings(spark, folder, scratch):
    rep = report.validation_report(spark, folder, AS_OF)
    rows = rep.collect()
    assert len(rows) == 1
    row = rows[0]
    verdict = validate.health_verdict(spark, folder, AS_OF).first()
    assert row["summary"]["overall_status"] == verdict["overall_status"]
    assert row["as_of"] == AS_OF
    for name in ("top_tickers", "first_missing_dates", "worst_zero_volume", "short_lived_tickers"):
        assert len(row[name]) <= 10
    top = sorted(tuple(r) for r in validate.top_tickers(spark, folder).collect())
    assert sorted(tuple(r) for r in row["top_tickers"]) == top
    out = os.path.join(scratch, "report")
    report.write_validation_report(spark, folder, out, AS_OF)
    back = spark.read.json(out)
    assert back.count() == 1
    assert "summary" in back.columns


def test_day_summary_matches_the_single_checks(spark, folder):
    from barforge.operators import bars as bar_ops
    from barforge.operators import quality as q
    from barforge.plans.adjust import clean_bars
    from tests.compare import assert_same_rows, spark_rows

    bars = clean_bars(spark, folder)
    regular = bar_ops.regular_hours(bars)
    summary = q.regular_day_summary(regular)
    assert_same_rows(spark_rows(q.gaps_from_summary(summary)), spark_rows(q.minute_gaps(regular)))
    rollup = summary.select("ticker", "date", "open", "high", "low", "close", "volume", "minute_count")
    assert_same_rows(spark_rows(rollup), spark_rows(bar_ops.regular_session_ohlcv(bars)))


def test_all_day_summary_matches_the_single_checks(spark, folder):
    from pyspark.sql import functions as F

    from barforge.operators import bars as bar_ops
    from barforge.operators import quality as q
    from barforge.plans.adjust import clean_bars
    from tests.compare import assert_same_rows, spark_rows

    bars = clean_bars(spark, folder)
    summary = q.all_day_summary(bars)
    regular = summary.where(F.col("minute_count") > 0)
    assert_same_rows(spark_rows(q.gaps_from_summary(regular)), spark_rows(q.minute_gaps(bar_ops.regular_hours(bars))))
    rollup = regular.select("ticker", "date", "open", "high", "low", "close", "volume", "minute_count")
    assert_same_rows(spark_rows(rollup), spark_rows(bar_ops.regular_session_ohlcv(bars)))
    sessions = q.session_counts(bars).groupBy("ticker").pivot("session", ["premarket", "afterhours", "overnight"]).sum("bars")
    per_ticker = summary.groupBy("ticker").agg(*[F.sum(s).alias(s) for s in ("premarket", "afterhours", "overnight")])
    per_ticker = per_ticker.where(F.col("premarket") + F.col("afterhours") + F.col("overnight") > 0)
    assert_same_rows(spark_rows(per_ticker), spark_rows(sessions.na.fill(0)))
