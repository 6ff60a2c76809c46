"""The threshold search agrees with a brute-force loop over the grid, and its holdout split is by date."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barforge.operators import signals as sig


def _brute(rows, surges, multiples, holdout_fraction, min_signals):
    dates = sorted({r["date"] for r in rows})
    n = len(dates)
    pr = {d: (k / (n - 1) if n > 1 else 0.0) for k, d in enumerate(dates)}
    out = {}
    for s in surges:
        for m in multiples:
            stats = {}
            for period in ("train", "test"):
                hit = [r for r in rows if (r["p_surge"] is not None and r["p_surge"] > s)
                       and (r["v_rel"] is not None and r["v_rel"] > m)
                       and (("test" if pr[r["date"]] >= 1 - holdout_fraction else "train") == period)]
                rets = [r["ret"] for r in hit if r["ret"] is not None]
                stats[period] = (len(hit), (sum(1 for x in rets if x > 0) / len(hit)) if hit else None,
                                 (sum(rets) / len(rets)) if rets else None)
            out[(s, m)] = stats
    eligible = [(k, v) for k, v in out.items() if v["train"][0] >= min_signals and v["train"][2] is not None]
    eligible.sort(key=lambda kv: (-round(kv[1]["train"][2], 9), -round(kv[1]["train"][1], 9), kv[0][0], kv[0][1]))
    ranks = {k: i + 1 for i, (k, _) in enumerate(eligible)}
    return out, ranks


def _frames(spark, rows):
    surge = spark.createDataFrame(
        [(r["ticker"], r["date"], 10.0, r["p_surge"], 1000.0, 11.0) for r in rows],
        "ticker string, date date, price_cutoff double, p_surge double, morning_volume double, morning_high double",
    )
    rel = spark.createDataFrame([(r["ticker"], r["date"], r["v_rel"]) for r in rows], "ticker string, date date, v_rel double")
    daily = spark.createDataFrame(
        [(r["ticker"], r["date"], None if r["ret"] is None else 10.0 * (1 + r["ret"] / 100)) for r in rows],
        "ticker string, date date, close double",
    )
    return surge, rel, daily


def test_matches_brute_force_on_made_up_rows(spark):
    import random

    rnd = random.Random(7)
    rows = []
    day0 = dt.date(2024, 1, 2)
    for d in range(30):
        for t in ("AAA", "BBB", "CCC", "DDD"):
            rows.append(
                {
                    "ticker": t,
                    "date": day0 + dt.timedelta(days=d),
                    # odd rows: missing surge, missing relative volume, missing close
                    "p_surge": None if rnd.random() < 0.05 else rnd.choice([0.0, 2.0, 3.0, 4.5, 8.0, 12.0]),
                    "v_rel": None if rnd.random() < 0.05 else rnd.choice([0.5, 1.0, 2.0, 2.5, 6.0]),
                    "ret": None if rnd.random() < 0.05 else rnd.choice([-4.0, -1.0, 0.0, 1.0, 3.0]),
                }
            )
    surges, multiples = (1.0, 3.0, 5.0, 10.0), (1.0, 2.0, 3.0)
    surge, rel, daily = _frames(spark, rows)
    got = sig.threshold_search(surge, rel, daily, surges=surges, multiples=multiples, holdout_fraction=0.3,
                               min_signals=3).collect()
    want, ranks = _brute(rows, surges, multiples, 0.3, 3)
    assert len(got) == len(surges) * len(multiples)
    for r in got:
        w = want[(r["surge"], r["multiple"])]
        for period in ("train", "test"):
            n, hr, mr = w[period]
            assert r[f"{period}_signals"] == n
            for a, b in ((r[f"{period}_hit_rate"], hr), (r[f"{period}_mean_return"], mr)):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        assert r["rank"] == ranks.get((r["surge"], r["multiple"]))
        assert r["best"] == (ranks.get((r["surge"], r["multiple"])) == 1)


def test_nothing_eligible_gives_no_best(spark):
    rows = [{"ticker": "AAA", "date": dt.date(2024, 1, 2), "p_surge": 0.5, "v_rel": 0.5, "ret": 1.0}]
    surge, rel, daily = _frames(spark, rows)
    got = sig.threshold_search(surge, rel, daily, surges=(1.0,), multiples=(1.0,)).collect()
    assert [(r["train_signals"], r["test_signals"], r["rank"], r["best"]) for r in got] == [(0, 0, None, False)]


@pytest.mark.parametrize("fraction", [0.25, 0.5])
def test_holdout_share(spark, sf0001, fraction):
    from barforge.plans import scan

    got = scan.threshold_search(spark, sf0001, holdout_fraction=fraction).collect()
    assert len(got) == 15 * 19
    loose = [r for r in got if r["surge"] == 1.0 and r["multiple"] == 1.0][0]
    tight = [r for r in got if r["surge"] == 15.0 and r["multiple"] == 10.0][0]
    assert loose["train_signals"] >= tight["train_signals"]
    assert sum(1 for r in got if r["best"]) <= 1
