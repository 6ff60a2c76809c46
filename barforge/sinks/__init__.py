"""Writers: partitioned Parquet, dynamic partition overwrite, versioned snapshots."""
