"""Output sinks: atomically replaced Parquet tables and one named file per watershed."""
