"""Reading the feed (Parquet, CSV) and storing results (Parquet tables, JDBC, JSON)."""
