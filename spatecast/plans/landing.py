"""Load CSV, JSON and map files into a new directory of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spatecast.runtime import concurrently
from spatecast.sources.landing import read_landing_tables
from spatecast.sources.tables import table_path


def import_files(spark: SparkSession, landing_dir: str, data_dir: str) -> DataFrame:
    """Write the raw tables and return the rejected files. Fails if ``data_dir`` already contains tables."""
    tables, rejected_df = read_landing_tables(spark, str(landing_dir).rstrip("/"))
    concurrently(
        spark,
        *(
            partial(df.write.parquet, table_path(data_dir, name))
            for name, df in tables.items()
        )
    )
    return rejected_df
