"""Scanning raw minute bars into the canonical schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.columns import OHLCV_COLUMNS, lenient_timestamp, nan_to_null, path_ticker, path_year

CANONICAL_COLUMNS = ("ticker", "ts", "open", "high", "low", "close", "volume", "year")


def scan_minute_bars(raw: DataFrame, keep_null_ts: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw minute rows -> canonical bars.

    The ticker and year come from the ``ticker=``/``year=`` folders of
    ``src_file`` (the path wins over the file's own ticker column, and a year
    that is not an integer becomes NULL).  Measures become doubles with NaN
    turned into NULL, rows without a timestamp are dropped, and ``seq_file`` /
    ``seq_row`` keep the file order used by deduplication.  Columns named in
    ``keep`` are passed on.
    """
    out = raw.select(
        path_ticker("src_file").alias("ticker"),
        F.col("ts").cast("timestamp").alias("ts"),
        *[nan_to_null(c).alias(c) for c in OHLCV_COLUMNS],
        path_year("src_file").alias("year"),
        F.col("src_file").alias("seq_file"),
        F.col("src_row").cast("int").alias("seq_row"),
        *keep,
    )
    return out if keep_null_ts else out.where(F.col("ts").isNotNull())


def filter_years(bars: DataFrame, years=(2024,)) -> DataFrame:
    """Keep bars whose source path year is in ``years``; bars without a path year are dropped."""
    return bars.where(F.col("year").isin([int(y) for y in years]))


# Column types of a raw minute file as the writers produce them.
RAW_TYPES = {
    "src_file": "string",
    "src_row": "int",
    "landed_at": "timestamp",
    "ticker": "string",
    "ts": "timestamp",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "year": "int",
}


def union_by_name(frames, types: dict[str, str] | None = None, time_unit: str = "ns") -> DataFrame:
    """Stack groups of raw files into one table, aligning columns by name.

    Each frame is one group of files that share a footer schema (read with
    ``spark.read.parquet`` per group, so no group needs a schema merge that
    fails on long-versus-double drift).  Known columns are cast to their
    canonical type with ``try_cast`` (an unreadable value becomes NULL rather
    than failing the job); a column a group lacks is NULL of that type.
    Timestamp columns stored as text or as integers (``time_unit`` since the
    epoch) are parsed as UTC instants.  Columns outside ``types`` are kept
    after the known ones, typed as in the first group that has them and cast
    to string where groups disagree.
    The result is a plain ``UNION ALL``: no row is dropped or merged.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    types = dict(RAW_TYPES if types is None else types)
    extra: dict[str, str] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name in types:
                continue
            t = f.dataType.simpleString()
            if f.name not in extra:
                extra[f.name] = t
            elif extra[f.name] != t:
                extra[f.name] = "string"
    out_types = {**types, **extra}

    def convert(c: str, stored: str, t: str):
        if t == "timestamp":
            return lenient_timestamp(c, stored, time_unit)
        return F.col(c).try_cast(t)

    def aligned(df: DataFrame) -> DataFrame:
        have = dict(df.dtypes)
        return df.select(
            *[
                (convert(c, have[c], t) if c in have else F.lit(None).cast(t)).alias(c)
                for c, t in out_types.items()
            ]
        )

    out = aligned(frames[0])
    for df in frames[1:]:
        out = out.unionByName(aligned(df))
    return out
