"""Writers: Parquet snapshots, JDBC tables and the hourly serving table."""
