"""Sources and sinks: Parquet inputs, CSV exports, the stored index."""
