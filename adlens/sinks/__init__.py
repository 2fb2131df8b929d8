"""Writers: Parquet tables, JSON and text folders, JDBC tables and versioned stores."""
