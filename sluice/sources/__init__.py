"""Sources and sinks: Parquet tables by name, JSON API pages."""
