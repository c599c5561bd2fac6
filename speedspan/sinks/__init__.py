"""Writers for Parquet tables, JSON Lines and published report files, on any Hadoop file system."""
