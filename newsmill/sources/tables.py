"""Reading the input tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsmill.session import ship_package


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections applied later are
    pushed into the scan by the optimizer."""
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))
