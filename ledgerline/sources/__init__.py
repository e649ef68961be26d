"""Sources and sinks: Parquet tables, CSV files and relational databases."""
