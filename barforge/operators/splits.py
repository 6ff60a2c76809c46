"""Split events: cleaning, cumulative factors, the as-of factor join and price adjustment."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barforge.functions.columns import (
    PRICE_COLUMNS,
    exchange_date,
    hhmm_seconds,
    nan_to_null,
    parse_split_date,
    round_half_even,
    seconds_of_day,
)
from barforge.functions.joins import MAX_BROADCAST_ROWS, has_at_most

RAW_SPLIT_COLUMNS = ("ticker", "execution_date", "split_to", "split_from")
# Accepted names of the split date, in order of preference.
DATE_ALIASES = ("execution_date", "ex_date", "date")
CLEAN_SPLIT_COLUMNS = ("ticker", "date", "split_to", "split_from", "split_step")


def normalize_split_schema(raw: DataFrame) -> DataFrame:
    """Resolve split columns ignoring case -> ticker, execution_date, split_to, split_from.

    The date is the first present of ``execution_date``, ``ex_date``, ``date``.
    A missing column is an error.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    date_col = next((by_lower[a] for a in DATE_ALIASES if a in by_lower), None)
    missing = [c for c in ("ticker", "split_to", "split_from") if c not in by_lower]
    if date_col is None:
        missing.append("execution_date")
    if missing:
        raise ValueError(f"split table lacks columns {missing}; has {raw.columns}")
    return raw.select(
        F.col(f"`{by_lower['ticker']}`").cast("string").alias("ticker"),
        F.col(f"`{date_col}`").alias("execution_date"),
        F.col(f"`{by_lower['split_to']}`").alias("split_to"),
        F.col(f"`{by_lower['split_from']}`").alias("split_from"),
    )


def clean_split_rows(normalized: DataFrame) -> DataFrame:
    """Parse dates leniently, drop unusable rows and derive ``split_step``.

    One row per kept input row; repeats are kept because they compound.
    ``split_step = 1 / (split_to / split_from)`` in that operation order.
    """
    dt = normalized.schema["execution_date"].dataType.simpleString()
    if dt == "date":
        date = F.col("execution_date")
    elif dt.startswith("timestamp"):
        date = F.to_date("execution_date")
    else:
        date = parse_split_date("execution_date")
    out = normalized.select(
        F.col("ticker"),
        date.alias("date"),
        F.col("split_to").try_cast("double").alias("split_to"),
        F.col("split_from").try_cast("double").alias("split_from"),
    )
    out = out.where(
        F.col("ticker").isNotNull()
        & F.col("date").isNotNull()
        & (F.col("split_to") > 0)
        & (F.col("split_from") > 0)
    )
    return out.withColumn("split_step", F.lit(1.0) / (F.col("split_to") / F.col("split_from")))


def clean_splits(raw: DataFrame, distinct: bool = False, as_of=None) -> DataFrame:
    """Raw split events (any column case, any date alias) -> ticker, date, split_to, split_from, split_step.

    By default a repeated row counts again (it compounds), as the feed
    delivers it.  ``distinct`` keeps one row per (ticker, date, split_to,
    split_from); ``as_of`` drops splits dated after that date, for
    adjusting history as it was known then.
    """
    out = clean_split_rows(normalize_split_schema(raw))
    if as_of is not None:
        out = out.where(F.col("date") <= F.lit(as_of).cast("date"))
    if distinct:
        out = out.dropDuplicates(["ticker", "date", "split_to", "split_from"])
    return out


def flatten_split_pages(pages: DataFrame) -> DataFrame:
    """The ``results`` arrays of saved feed pages as raw split rows; NULL or empty pages add nothing."""
    return pages.select(F.explode("results").alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in RAW_SPLIT_COLUMNS]
    )


def split_factors(clean: DataFrame) -> DataFrame:
    """Cumulative back-adjustment factor per ticker and split date.

    ``post_factor`` multiplies the steps of every kept split dated on or after
    ``change_dt`` (same-day and repeated rows each count); ``valid_from`` is the
    ticker's previous split date.  A bar dated d takes the row with
    valid_from <= d < change_dt.  Same-day steps are multiplied first, so the
    running product does not depend on tie order.  The window is per ticker
    over split dates only, which stays small however many bars there are.
    """
    per_day = clean.groupBy("ticker", F.col("date").alias("change_dt")).agg(
        F.product("split_step").alias("day_step")
    )
    later_first = Window.partitionBy("ticker").orderBy(F.col("change_dt").desc())
    return per_day.select(
        "ticker",
        "change_dt",
        F.product("day_step").over(later_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("post_factor"),
        F.lead("change_dt").over(later_first).alias("valid_from"),
    )


def attach_split_factor(bars: DataFrame, factors: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Forward, strict, left as-of join: each bar gets the factor of its ticker's first split after its date.

    ``bars`` needs ticker and date.  Bars of tickers without a later split get
    1.0.  When the factor table is small (checked) it is broadcast and the bars
    are not shuffled for the join at all; otherwise the as-of match is resolved
    per distinct (ticker, date) and joined back on that fine-grained key, so a
    ticker with very many bars never lands in a single task.
    """
    f = factors.select(
        F.col("ticker").alias("f_ticker"),
        F.col("change_dt").alias("f_change_dt"),
        F.col("post_factor").alias("f_post_factor"),
        F.col("valid_from").alias("f_valid_from"),
    )

    def in_range(d: F.Column) -> F.Column:
        return (F.col("f_change_dt") > d) & (F.col("f_valid_from").isNull() | (F.col("f_valid_from") <= d))

    if has_at_most(factors, max_broadcast_rows):
        joined = bars.join(
            F.broadcast(f), (F.col("ticker") == F.col("f_ticker")) & in_range(F.col("date")), "left"
        )
        return joined.withColumn("post_factor", F.coalesce(F.col("f_post_factor"), F.lit(1.0))).drop(
            "f_ticker", "f_change_dt", "f_post_factor", "f_valid_from"
        )
    days = bars.select(F.col("ticker").alias("d_ticker"), F.col("date").alias("d_date")).distinct()
    day_factor = days.join(f, (F.col("d_ticker") == F.col("f_ticker")) & in_range(F.col("d_date")), "inner").select(
        F.col("d_ticker").alias("ticker"), F.col("d_date").alias("date"), F.col("f_post_factor").alias("post_factor")
    )
    return bars.join(day_factor, ["ticker", "date"], "left").withColumn(
        "post_factor", F.coalesce(F.col("post_factor"), F.lit(1.0))
    )


def adjust_prices(bars: DataFrame, decimals: int = 6) -> DataFrame:
    """Prices x factor rounded half-even to ``decimals``; volume / factor, unrounded."""
    factor = F.col("post_factor")
    cols = {c: round_half_even(F.col(c) * factor, decimals) for c in PRICE_COLUMNS if c in bars.columns}
    if "volume" in bars.columns:
        cols["volume"] = F.col("volume") / factor
    return bars.withColumns(cols)


def bars_near_splits(bars: DataFrame, clean: DataFrame, window_days: int = 5) -> DataFrame:
    """Bars dated up to ``window_days`` calendar days before or after a split of their ticker.

    Applied to raw bars, it spares the deduplication all others.
    """
    around = F.sequence(F.date_sub("date", window_days), F.date_add("date", window_days))
    days = clean.select(F.col("ticker"), F.explode(around).alias("date")).distinct()
    return bars.withColumn("date", exchange_date("ts")).join(days, ["ticker", "date"], "left_semi")


def adjustment_state(
    bars: DataFrame,
    clean: DataFrame,
    window_days: int = 5,
    tolerance: float = 0.1,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per split (ticker, date): do the stored bars around it already look split-adjusted?

    ``bars`` are clean deduplicated bars with an exchange ``date``.  before and
    after are the mean close of the bars dated up to ``window_days`` calendar
    days before and after the split (the split day itself excluded).  The
    expected raw drop is the split ratio (same-day splits multiply), so
    observed = before / after near the ratio means *unadjusted*, near 1 means
    *adjusted*, anything else *inconclusive*; a side without closes is
    *insufficient_data*.

    Bars are first reduced to one (sum, count) of closes per ticker-day, so the
    band join touches ticker-days, not minutes.
    """
    ratios = (
        clean.withColumn("r", F.col("split_to") / F.col("split_from"))
        .where(F.col("r") != 1.0)
        .groupBy("ticker", "date")
        .agg(F.product("r").alias("ratio"))
        .where(F.col("ratio") != 1.0)
    )
    day_close = bars.groupBy(F.col("ticker").alias("b_ticker"), F.col("date").alias("b_date")).agg(
        F.sum("close").alias("sum_close"), F.count("close").alias("n_close")
    )
    lo = F.date_sub(F.col("date"), window_days)
    hi = F.date_add(F.col("date"), window_days)
    cond = (
        (F.col("b_ticker") == F.col("ticker"))
        & (F.col("b_date") >= lo)
        & (F.col("b_date") <= hi)
        & (F.col("b_date") != F.col("date"))
    )
    # splits are broadcast (size checked) into an inner band join, so the
    # ticker-day closes are not shuffled; splits without nearby bars come back
    # through the equi left join on (ticker, date) below
    side = F.broadcast(ratios) if has_at_most(ratios, max_broadcast_rows) else ratios
    near = day_close.join(side, cond, "inner")
    before = F.col("b_date") < F.col("date")
    after = F.col("b_date") > F.col("date")
    sides = near.groupBy("ticker", "date").agg(
        (F.sum(F.when(before, F.col("sum_close"))) / F.sum(F.when(before, F.col("n_close")))).alias("before"),
        (F.sum(F.when(after, F.col("sum_close"))) / F.sum(F.when(after, F.col("n_close")))).alias("after"),
    )
    agg = ratios.join(sides, ["ticker", "date"], "left")
    observed = F.when(F.col("after") > 0, F.col("before") / F.col("after"))
    agg = agg.withColumn("observed", observed)
    o, r = F.col("observed"), F.col("ratio")
    status = (
        F.when(F.col("before").isNull() | F.col("after").isNull() | o.isNull(), "insufficient_data")
        .when(F.abs(o / r - 1.0) <= tolerance, "unadjusted")
        .when(F.abs(o - 1.0) <= tolerance, "adjusted")
        .otherwise("inconclusive")
    )
    return agg.select("ticker", "date", "ratio", "observed", status.alias("status"))


def adjustment_verdict(states: DataFrame) -> DataFrame:
    """One row: counts per status and ``abort`` when adjusted splits outnumber unadjusted ones."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("adjusted", "unadjusted", "inconclusive", "insufficient_data")]
    return states.agg(*counts).withColumn(
        "abort", F.col("adjusted") > F.col("unadjusted")
    )


def merge_split_sources(table_clean: DataFrame, feed_clean: DataFrame) -> DataFrame:
    """One row per distinct event (ticker, date, split_to, split_from) of either cleaned source.

    ``copies`` is the larger of the event's row counts in the two sources:
    repeats inside one source are real repeats, while the same event seen in
    both sources is one event.
    """
    key = ["ticker", "date", "split_to", "split_from"]
    both = table_clean.select(*key, F.lit(1).alias("t"), F.lit(0).alias("f")).unionByName(
        feed_clean.select(*key, F.lit(0).alias("t"), F.lit(1).alias("f"))
    )
    return both.groupBy(*key).agg(
        (F.sum("t") > 0).alias("in_table"),
        (F.sum("f") > 0).alias("in_feed"),
        F.greatest(F.sum("t"), F.sum("f")).cast("bigint").alias("copies"),
    )


def expand_copies(merged: DataFrame) -> DataFrame:
    """Merged events back to clean split rows, one per copy, so repeats keep compounding."""
    rows = merged.select(
        "ticker", "date", "split_to", "split_from", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_k")
    ).drop("_k")
    return rows.withColumn("split_step", F.lit(1.0) / (F.col("split_to") / F.col("split_from")))


def split_announcements(notices: DataFrame, cutoff: str = "10:00") -> DataFrame:
    """Splits as they were known on each date, from company notices.

    A notice counts from its New York date, or from the next day when it came out at ``cutoff`` or
    later.  Of several notices about a split that count from the same day the last one holds, until
    ``known_to``, the day from which a newer one counts.  A cancelled or unusable notice gives no row
    but still ends the one before it.  The splits known on day d are the rows with
    ``known_from <= d`` and ``known_to`` NULL or after d.
    """
    late = (seconds_of_day("announced_at") >= hhmm_seconds(cutoff)).cast("int")
    counted = notices.withColumn("known_from", F.date_add(exchange_date("announced_at"), late))
    content = F.struct("ticker", "status", F.col("execution_date").alias("date"),
                       nan_to_null("split_to").alias("split_to"), nan_to_null("split_from").alias("split_from"))
    last = counted.groupBy("split_id", "known_from").agg(
        F.max_by(content, F.struct("announced_at", "notice_id")).alias("n")
    )
    by_day = Window.partitionBy("split_id").orderBy("known_from")
    held = last.select("split_id", "known_from", F.lead("known_from").over(by_day).alias("known_to"), "n.*")
    cancelled = F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))
    usable = ~cancelled & F.col("date").isNotNull() & (F.col("split_to") > 0) & (F.col("split_from") > 0)
    return held.where(usable).select(
        "split_id", "ticker", "date", "split_to", "split_from", "known_from", "known_to",
        F.datediff("date", "known_from").alias("lead_days"),
    )
