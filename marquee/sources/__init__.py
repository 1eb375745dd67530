"""Readers and writers: Parquet tables, `::` text files, raw deliveries,
SQL over views, output tables and JDBC targets."""
