"""Jobs over stored tables: each takes a session and a folder of Parquet tables."""
