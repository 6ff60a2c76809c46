"""The continuation model learns a planted rule out of sample and never trains on held-out dates."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from barforge.operators import continuation as cont


def _examples(spark, n_days=60, per_day=12, seed=3):
    """Made-up screened days: a surge continues when surge plus twice the relative volume exceeds 18."""
    rnd = random.Random(seed)
    rows = []
    day0 = dt.date(2023, 1, 3)
    for d in range(n_days):
        for k in range(per_day):
            p = rnd.uniform(2.0, 20.0)
            v = None if rnd.random() < 0.05 else rnd.uniform(0.5, 8.0)  # odd rows: missing relative volume
            cont_ = p + 2.0 * (v or 0.0) > 18.0
            if rnd.random() < 0.03:
                cont_ = not cont_
            rows.append((f"T{k:02d}", day0 + dt.timedelta(days=d), 10.0, 10.5 if cont_ else 9.5, p, 0.0,
                         12.0, 2.3, 0.0, v, None, None, None, None, None, None, None, cont_))
    schema = (
        "ticker string, date date, price_cutoff double, session_close double, p_surge double, below_open double, "
        "log_volume double, log_price double, news double, v_rel double, retrace_pct double, r_cut double, "
        "gap_pct double, f_size double, m_cap double, short_interest double, spread_pct double, continued boolean"
    )
    return spark.createDataFrame(rows, schema)


def test_learns_planted_rule_out_of_sample(spark):
    scored = cont.fit_and_score(_examples(spark), holdout_fraction=0.25)
    acc = cont.accuracy_by_period(scored)
    examples, accuracy, baseline = acc["test"]
    assert examples == 15 * 12
    assert accuracy >= 0.85
    assert accuracy > baseline + 0.1


def test_held_out_dates_come_last(spark):
    scored = cont.fit_and_score(_examples(spark, n_days=20), holdout_fraction=0.25)
    train = [r["date"] for r in scored.where("period = 'train'").select("date").collect()]
    test = [r["date"] for r in scored.where("period = 'test'").select("date").collect()]
    assert train and test and max(train) < min(test)


def test_one_label_falls_back_to_the_training_share(spark):
    one = _examples(spark, n_days=8).withColumn("continued", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(False))
    got = cont.fit_and_score(one).select("probability", "predicted").distinct().collect()
    assert [(r["probability"], r["predicted"]) for r in got] == [(0.0, False)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_query_on_tables(spark, folder, request):
    from barforge.plans import scan

    root = request.getfixturevalue(folder)
    df = scan.continuation_model(spark, root)
    assert df.columns == ["ticker", "date", "period", "p_surge", "probability", "predicted", "continued"]
    rows = df.collect()
    assert all(r["p_surge"] >= 2.0 for r in rows)
    assert all(r["probability"] is None or 0.0 <= r["probability"] <= 1.0 for r in rows)
    assert len({(r["ticker"], r["date"]) for r in rows}) == len(rows)
