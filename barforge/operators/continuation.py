"""Does a morning surge continue into the close?  A model learned from screened ticker-days.

Each screened ticker-day (morning surge of at least ``min_surge`` percent by
the cutoff) becomes one example.  Its features are known at the cutoff: the
surge, relative volume, retracement, gap from the previous close, morning
volume and price, the latest company snapshot, the quoted spread and recent
news.  The label says whether the regular session closed above the cutoff
price.  A logistic regression from ``pyspark.ml`` is fitted on the earlier
dates and scored on the held-out later ones, so the reported held-out
accuracy is an honest out-of-sample figure.  Training is distributed
(one aggregation pass over the examples per optimizer step); the examples
table has one row per screened ticker-day and is materialized once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.columns import nan_to_null, relative_spread_pct, valid_quote
from barforge.operators.signals import holdout_periods, ok
from barforge.session import materialize

# Features that may be missing get a 0 value and a 0/1 indicator column.
OPTIONAL_FEATURES = ("v_rel", "retrace_pct", "r_cut", "gap_pct", "f_size", "m_cap", "short_interest", "spread_pct")
FEATURES = ("p_surge", "below_open", "log_volume", "log_price", "news", *OPTIONAL_FEATURES)


def continuation_examples(
    features: DataFrame,
    gaps: DataFrame,
    session_close: DataFrame,
    quotes: DataFrame,
    catalysts: DataFrame,
    min_surge: float = 2.0,
) -> DataFrame:
    """One labelled row per screened ticker-day: cutoff features, the session close and ``continued``.

    ``features`` is the per ticker-day morning table (surge, v_rel, retracement,
    snapshot, r_cut); ``gaps`` has gap_pct; ``session_close`` has the regular
    session's close.  Days without a close have no outcome and are left out.
    """
    q = quotes.select("ticker", "date", nan_to_null("bid").alias("bid"), nan_to_null("ask").alias("ask"))
    spread = q.groupBy("ticker", "date").agg(F.min(F.when(valid_quote(), relative_spread_pct())).alias("spread_pct"))
    news = (
        catalysts.select("ticker", F.explode(F.array(F.col("date"), F.date_add("date", 1))).alias("date"))
        .distinct()
        .withColumn("news", F.lit(1.0))
    )
    screened = features.where(ok(F.col("p_surge") >= F.lit(float(min_surge))))
    j = (
        screened.join(gaps.select("ticker", "date", "gap_pct"), ["ticker", "date"], "left")
        .join(session_close.select("ticker", "date", F.col("close").alias("session_close")), ["ticker", "date"], "inner")
        .join(spread, ["ticker", "date"], "left")
        .join(news, ["ticker", "date"], "left")
        .where(F.col("session_close").isNotNull() & F.col("price_cutoff").isNotNull())
    )
    return j.select(
        "ticker",
        "date",
        "price_cutoff",
        "session_close",
        F.col("p_surge").cast("double").alias("p_surge"),
        F.coalesce(F.col("below_open").cast("double"), F.lit(0.0)).alias("below_open"),
        F.log1p(F.greatest(F.col("morning_volume"), F.lit(0.0))).alias("log_volume"),
        F.log(F.greatest(F.col("price_cutoff"), F.lit(1e-6))).alias("log_price"),
        F.coalesce("news", F.lit(0.0)).alias("news"),
        *[F.col(c).cast("double").alias(c) for c in OPTIONAL_FEATURES],
        (F.col("session_close") > F.col("price_cutoff")).alias("continued"),
    )


def _design(examples: DataFrame) -> DataFrame:
    """Fill missing optional features with 0 and add their indicators, then assemble the vector."""
    from pyspark.ml.feature import VectorAssembler

    filled = examples.withColumns(
        {
            **{f"{c}_missing": F.col(c).isNull().cast("double") for c in OPTIONAL_FEATURES},
            **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in OPTIONAL_FEATURES},
            "label": F.col("continued").cast("double"),
        }
    )
    inputs = [*FEATURES, *[f"{c}_missing" for c in OPTIONAL_FEATURES]]
    return VectorAssembler(inputCols=inputs, outputCol="x").transform(filled)


def fit_and_score(examples: DataFrame, holdout_fraction: float = 0.25, reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Fit on the earlier dates, score every example: (ticker, date, period, p_surge, probability, predicted, continued).

    With no training rows, or a single label among them, the probability is
    the training share of continued days (NULL without training rows).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    periods = holdout_periods(examples, holdout_fraction)
    rows = materialize(_design(examples.join(F.broadcast(periods), "date")))
    counts = {r["label"]: r["n"] for r in rows.where(F.col("period") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    cols = ["ticker", "date", "period", "p_surge"]
    if len(counts) < 2:
        total = sum(counts.values())
        prior = (counts.get(1.0, 0) / total) if total else None
        p = F.lit(prior).cast("double")
        return rows.select(*cols, p.alias("probability"), ok(p > 0.5).alias("predicted"), "continued")
    lr = LogisticRegression(featuresCol="x", labelCol="label", regParam=reg, maxIter=max_iter, standardization=True)
    model = lr.fit(rows.where(F.col("period") == "train"))
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*cols, p.alias("probability"), (F.col("prediction") == 1.0).alias("predicted"), "continued")


def accuracy_by_period(scored: DataFrame) -> dict:
    """{period: (examples, accuracy, accuracy of always guessing the training majority)}; two rows reach the driver."""
    rows = {
        r["period"]: r
        for r in scored.groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("examples"),
            F.avg((F.col("predicted") == F.col("continued")).cast("double")).alias("accuracy"),
            F.avg(F.col("continued").cast("double")).alias("share"),
        )
        .collect()
    }
    majority = rows["train"]["share"] >= 0.5 if "train" in rows else False
    return {
        p: (r["examples"], r["accuracy"], r["share"] if majority else 1.0 - r["share"])
        for p, r in rows.items()
    }
