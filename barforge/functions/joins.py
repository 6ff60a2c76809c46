"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest dimension (in rows) the jobs broadcast to every executor.  Split
# factors, calendars and parameter grids stay far below it; anything larger is
# joined through a shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (stops counting at max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows
