"""The full validation run: nine check groups, headline metrics and one nested report.

``validate_dataset`` returns every group's metrics as a long table
(group, metric, value, text) plus the verdict; ``validation_report`` returns
the same checks as one nested row (a struct per group, bounded lists for the
top-10 style findings, run metadata and the verdict), and
``write_validation_report`` stores it as one JSON document.  Per-ticker
findings go into the report as counts and maxima, never as unbounded lists.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import bars as bar_ops
from barforge.operators import files as file_ops
from barforge.operators import quality as q
from barforge.plans.adjust import clean_bars
from barforge.session import ensure_utc, materialize
from barforge.sources.tables import read_table


def attach_row(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Widen a one-row frame with the columns of other one-row frames (each read once, as a scalar subquery)."""
    out = first
    for i, other in enumerate(others):
        packed = other.select(F.struct(*other.columns).alias("s")).scalar()
        out = out.select("*", packed.alias(f"_r{i}")).select(*out.columns, *[F.col(f"_r{i}.{c}").alias(c) for c in other.columns])
    return out


class Checks:
    """The check outputs of one data folder, built lazily from shared inputs."""

    def __init__(self, spark: SparkSession, root: str, as_of=None):
        ensure_utc(spark)
        self.root, self.as_of = root, as_of
        self.daily = read_table(spark, root, "daily_bars")
        self.days = read_table(spark, root, "trading_days")
        self.listing = read_table(spark, root, "file_listing")
        self.raw = read_table(spark, root, "minute_bars")
        self.bars = clean_bars(spark, root)
        self._summary = None

    def days_summary(self) -> DataFrame:
        """Per ticker-day: regular-hours rollup, gaps and other-session bar counts, built once for every check."""
        if self._summary is None:
            self._summary = materialize(q.all_day_summary(self.bars))
        return self._summary

    def regular_days(self) -> DataFrame:
        return self.days_summary().where(F.col("minute_count") > 0)

    def recon(self) -> DataFrame:
        return q.reconcile_minute_daily(self.regular_days().drop("gap_count", "max_gap"), self.daily)

    def gaps(self) -> DataFrame:
        return q.gaps_from_summary(self.regular_days())

    def groups(self) -> dict[str, DataFrame]:
        """One-row summaries of the nine groups."""
        gaps = self.gaps()
        quality = q.minute_quality(self.raw)
        recon = self.recon()
        life = q.ticker_lifecycle(self.daily)
        return {
            "file_completeness": file_ops.file_completeness(self.listing),
            "date_coverage": attach_row(q.date_coverage(self.daily, self.days, self.as_of), q.weekend_dates(self.daily)),
            "minute_integrity": attach_row(quality.agg(
                F.count(F.lit(1)).alias("tickers_with_issues"),
                F.coalesce(F.sum("null_cells"), F.lit(0)).alias("null_cells"),
                F.coalesce(F.sum("zero_price_cells"), F.lit(0)).alias("zero_price_cells"),
                F.coalesce(F.sum("negative_volume"), F.lit(0)).alias("negative_volume"),
                F.coalesce(F.sum("ohlc_violations"), F.lit(0)).alias("ohlc_violations"),
            ), gaps.agg(
                F.count(F.lit(1)).alias("tickers_with_gaps"),
                F.coalesce(F.sum("gap_count"), F.lit(0)).alias("gaps"),
                F.max("max_gap_minutes").alias("max_gap_minutes"),
            )),
            "data_consistency": recon.agg(
                F.count(F.lit(1)).alias("compared_days"),
                F.count_if(F.col("open_match")).alias("open_matches"),
                F.count_if(F.col("high_match")).alias("high_matches"),
                F.count_if(F.col("low_match")).alias("low_matches"),
                F.count_if(F.col("close_match")).alias("close_matches"),
                F.avg("volume_diff_pct").alias("mean_volume_diff_pct"),
            ),
            "volume_integrity": attach_row(q.volume_integrity(self.daily), q.extreme_volume(self.daily)),
            "price_sanity": attach_row(q.price_sanity(self.daily), q.price_distribution(self.daily)),
            "ticker_coverage": attach_row(
                q.listing_status(self.daily), q.lifecycle_buckets(self.daily),
                life.agg(F.avg("days_active").alias("mean_days_active")),
            ),
            "trading_hours": self.days_summary().agg(
                *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("premarket", "afterhours", "overnight")],
                F.countDistinct(
                    F.when(F.col("premarket") + F.col("afterhours") + F.col("overnight") > 0, F.col("ticker"))
                ).alias("tickers_outside_regular"),
            ),
            "data_freshness": attach_row(q.data_freshness(self.daily, self.as_of), q.stale_tickers(self.daily)),
        }

    def verdict(self) -> DataFrame:
        return q.health_verdict(q.date_coverage(self.daily, self.days, self.as_of), self.recon(),
                                q.volume_integrity(self.daily), self.gaps())

    def findings(self) -> dict[str, DataFrame]:
        """Bounded lists for the report (each at most ten rows)."""
        return {
            "top_tickers": q.top_tickers(self.daily),
            "first_missing_dates": q.first_missing_dates(self.daily, self.days, self.as_of),
            "worst_zero_volume": q.worst_zero_volume(self.daily),
            "short_lived_tickers": q.short_lived_tickers(self.daily),
        }


def _long(group: str, one_row: DataFrame) -> DataFrame:
    numeric = [f.name for f in one_row.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "boolean")]
    text = [f.name for f in one_row.schema.fields if f.name not in numeric]
    base = one_row.select(
        *[F.col(c).cast("double").alias(c) for c in numeric], *[F.col(c).cast("string").alias(c) for c in text]
    )
    pieces = []
    if numeric:
        pieces.append(
            base.unpivot([], numeric, "metric", "value").select(
                F.lit(group).alias("group"), "metric", "value", F.lit(None).cast("string").alias("text")
            )
        )
    if text:
        pieces.append(
            base.unpivot([], text, "metric", "text").select(
                F.lit(group).alias("group"), "metric", F.lit(None).cast("double").alias("value"), "text"
            )
        )
    return reduce(DataFrame.unionByName, pieces)


def validate_dataset(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All nine check groups as (group, metric, value, text) rows, then the verdict."""
    checks = Checks(spark, root, as_of)
    parts = [_long(g, df) for g, df in checks.groups().items()]
    v = checks.verdict().select(
        F.lit("verdict").alias("group"),
        F.lit("overall_status").alias("metric"),
        F.lit(None).cast("double").alias("value"),
        F.concat_ws(
            "; ", "overall_status", F.concat_ws(",", "critical_issues"), F.concat_ws(",", "warnings")
        ).alias("text"),
    )
    return reduce(DataFrame.unionByName, parts + [v])


def validation_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One nested row: run metadata, a struct per check group, bounded findings and the verdict."""
    checks = Checks(spark, root, as_of)
    anchor = checks.verdict()
    cols = [
        F.current_timestamp().alias("generated_at"),
        (F.lit(as_of).cast("date") if as_of else F.current_date()).alias("as_of"),
        F.lit(root).alias("data_folder"),
        F.struct("overall_status", "critical_issues", "warnings").alias("summary"),
    ]
    for group, df in checks.groups().items():
        cols.append(df.select(F.struct(*df.columns).alias("s")).scalar().alias(group))
    for name, df in checks.findings().items():
        item = F.struct(*df.columns)
        cols.append(df.agg(F.array_sort(F.collect_list(item))).scalar().alias(name))
    return anchor.select(*cols)


def write_validation_report(spark: SparkSession, root: str, out_path: str, as_of=None) -> DataFrame:
    """Write the report as one JSON document and return it."""
    report = validation_report(spark, root, as_of or _dt.date.today())
    report.coalesce(1).write.mode("overwrite").json(out_path)
    return report
