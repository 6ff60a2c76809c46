"""barforge: minute-bar market data jobs on Spark.

Compacts raw minute files, back-adjusts bars for stock splits, rolls them up to
daily bars, audits data quality against a trading calendar and screens the
morning session for momentum candidates.  Every job is a DataFrame plan, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__version__ = "0.1.0"
