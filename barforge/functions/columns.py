"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.session import EXCHANGE_TZ

# Session bounds on the exchange clock, in seconds after local midnight.
PREMARKET_START = 4 * 3600
REGULAR_START = 9 * 3600 + 30 * 60
REGULAR_END = 16 * 3600
AFTERHOURS_END = 20 * 3600

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN replaced by NULL (NaN would win ``max`` and spoil ``sum``)."""
    c = col_of(c).cast("double")
    return F.when(~F.isnan(c), c)


def path_segment(path: str | Column, key: str) -> Column:
    """Value of the first ``key=value`` folder of a relative or absolute path, NULL if absent or empty.

    Plain text functions do this several times faster than a regular expression, and every raw row needs it.
    """
    folder = f"/{key}="
    rooted = F.concat(F.lit("/"), col_of(path))
    at = F.instr(rooted, folder)
    rest = F.substr(rooted, at + len(folder))
    value = F.substring_index(rest, "/", 1)
    return F.when((at > 0) & F.contains(rest, F.lit("/")) & (value != ""), value)


def path_ticker(path: str | Column) -> Column:
    return path_segment(path, "ticker")


def path_year(path: str | Column) -> Column:
    """Integer ``year=`` segment of a path; NULL when missing or not an integer."""
    seg = path_segment(path, "year")
    return F.when(seg.rlike(r"^[0-9]+$"), seg.try_cast("int"))


def file_name(path: str | Column) -> Column:
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def is_data_file_name(path: str | Column) -> Column:
    """Parquet data file: the name ends ``.parquet`` and starts with neither ``.`` nor ``_``."""
    name = file_name(path)
    return name.endswith(".parquet") & ~name.startswith(".") & ~name.startswith("_")


def local_time(ts: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    """Wall-clock time on the exchange clock (the session zone must be UTC)."""
    return F.from_utc_timestamp(col_of(ts), tz)


def exchange_date(ts: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    """Calendar date of a UTC instant on the exchange clock, daylight saving applied."""
    return F.to_date(local_time(ts, tz))


def seconds_of_day(ts: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    local = local_time(ts, tz)
    return F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)


def minute_of_day(ts: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    local = local_time(ts, tz)
    return (F.hour(local) * 60 + F.minute(local)).cast("int")


def hhmm_seconds(hhmm: str) -> int:
    """``"09:30"`` or ``"09:30:15"`` as seconds after midnight."""
    parts = [int(p) for p in hhmm.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def round_half_even(c: str | Column, decimals: int = 6) -> Column:
    """Round half to even the way NumPy does it: scale, ``rint``, unscale."""
    scale = float(10**decimals)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def parse_split_date(c: str | Column) -> Column:
    """Trimmed ``YYYY-MM-DD``, optionally followed by ``T00:00:00``; anything else is NULL."""
    text = F.trim(col_of(c).cast("string"))
    day = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T00:00:00)?$", 1)
    return F.when(day != "", day.try_cast("date"))


def any_true(*conds: Column) -> Column:
    """OR of conditions where a NULL operand counts as false."""
    out = F.lit(False)
    for cond in conds:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def ohlc_inconsistent(o: str = "open", h: str = "high", l: str = "low", c: str = "close") -> Column:
    """High below low, or open or close outside [low, high]; comparisons with NULL are false."""
    o, h, l, c = F.col(o), F.col(h), F.col(l), F.col(c)
    return any_true(h < l, o > h, o < l, c > h, c < l)


def relative_spread_pct(bid: str = "bid", ask: str = "ask") -> Column:
    """(ask - bid) / midpoint x 100."""
    b, a = F.col(bid), F.col(ask)
    return (a - b) / ((a + b) / F.lit(2.0)) * F.lit(100.0)


def valid_quote(bid: str = "bid", ask: str = "ask") -> Column:
    """Positive bid and ask not below it; NULL counts as invalid."""
    b, a = F.col(bid), F.col(ask)
    return F.coalesce((b > 0) & (a >= b), F.lit(False))


def pct_change(new: Column, base: Column) -> Column:
    """(new / base - 1) x 100, NULL if either is NULL or base <= 0."""
    return F.when(base > 0, (new / base - F.lit(1.0)) * F.lit(100.0))


def first_by_time(value: str, ts: str = "ts", skip_nulls: bool = True) -> Column:
    """Value of the earliest row; with ``skip_nulls`` the earliest row whose value is not NULL.

    ``min_by`` keeps a fixed-width (value, time) buffer, so the aggregation
    stays a hash aggregate with a partial step before the shuffle; a NULL
    ordering key is ignored, which is how NULL values are skipped.
    """
    v, t = F.col(value), F.col(ts)
    return F.min_by(v, F.when(v.isNotNull(), t) if skip_nulls else t)


def last_by_time(value: str, ts: str = "ts", skip_nulls: bool = True) -> Column:
    """Value of the latest row; with ``skip_nulls`` the latest row whose value is not NULL."""
    v, t = F.col(value), F.col(ts)
    return F.max_by(v, F.when(v.isNotNull(), t) if skip_nulls else t)


def lenient_timestamp(c: str | Column, dtype: str, unit: str = "ns") -> Column:
    """A bar time stored as any type, as a UTC instant; values that do not parse become NULL.

    ``dtype`` is the stored Spark type (``df.dtypes``).  Strings are parsed
    with ``try_to_timestamp`` (a value without a zone means UTC, since the
    session clock is UTC).  Integers count ``unit`` (ns, us, ms or s) since the
    epoch; nanoseconds are truncated to whole microseconds with integer
    arithmetic, so no precision is lost through a double.  A naive
    ``timestamp_ntz`` means UTC.
    """
    col = col_of(c)
    if dtype == "timestamp":
        return col
    if dtype in ("timestamp_ntz", "date"):
        return col.cast("timestamp")
    if dtype == "string":
        return F.try_to_timestamp(F.trim(col))
    if dtype in ("bigint", "int", "smallint", "tinyint") or dtype.startswith("decimal") or dtype in ("double", "float"):
        n = F.when(~F.isnan(col.cast("double")), col).try_cast("bigint") if dtype in ("double", "float") else col.try_cast("bigint")
        if unit == "ns":
            return F.timestamp_micros(((n - F.pmod(n, F.lit(1000))) / F.lit(1000)).cast("bigint"))
        if unit == "us":
            return F.timestamp_micros(n)
        if unit == "ms":
            return F.timestamp_millis(n)
        if unit == "s":
            return F.timestamp_seconds(n)
        raise ValueError(f"unknown time unit {unit!r}")
    return F.lit(None).cast("timestamp")
