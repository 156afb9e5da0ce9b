"""Reading entity and event tables.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Reads are lazy: column
selection and filters applied later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; optionally project to ``columns`` so the scan reads only those."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def nan_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn NaN into NULL in the given double columns (NaN compares as the largest double in Spark)."""
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols})


class Tables:
    """Lazy accessor for the read-only input tables under one root folder.

    Resolved tables are kept per session and root, so a job that touches a table from
    several operators lists its files and reads its footers once. ``refresh`` forgets them
    (for roots whose files change between jobs).
    """

    _resolved: dict[tuple, DataFrame] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        key = (id(self.spark), self.root, name)
        df = Tables._resolved.get(key)
        if df is None or df.sparkSession is not self.spark:
            df = read_table(self.spark, self.root, name)
            Tables._resolved[key] = df
        return df

    @classmethod
    def refresh(cls) -> None:
        from riskflow.functions.lineage import forget
        cls._resolved.clear()
        forget()
