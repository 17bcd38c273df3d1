"""Reading and writing tables: Parquet folders, CSV, catalog tables and JDBC databases."""
