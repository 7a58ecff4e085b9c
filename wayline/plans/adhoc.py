"""Ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.model import INPUT_TABLES
from wayline.sources.tables import find_table


def run_sql(spark: SparkSession, data_dir: str, query: str = "SHOW VIEWS") -> DataFrame:
    """Register the tables in the data directory or warehouse as temporary views and run a Spark SQL `query`."""
    for spec in INPUT_TABLES:
        if (df := find_table(spark, data_dir, spec)) is not None:
            df.createOrReplaceTempView(spec.name)
    return spark.sql(query)
