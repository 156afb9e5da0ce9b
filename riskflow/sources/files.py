"""Dataset discovery and versioned writes."""

from __future__ import annotations

import fnmatch
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

FORMATS = {"parquet": "parquet", "csv": "csv", "jsonl": "json", "json": "json"}


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def find_matching(spark: SparkSession, root: str, pattern: str) -> str:
    """First path (in sorted order) under ``root``, searched recursively, whose name matches
    the glob ``pattern``; a folder counts as a dataset. Raises when nothing matches."""
    fs, base = _fs(spark, root)
    found = []
    stack = [base]
    while stack:
        for st in fs.listStatus(stack.pop()):
            name = st.getPath().getName()
            if fnmatch.fnmatch(name, pattern):
                found.append(st.getPath().toString())
            elif st.isDirectory():
                stack.append(st.getPath())
    if not found:
        raise FileNotFoundError(f"no dataset matching {pattern!r} under {root}")
    return sorted(found)[0]


def scan_matching(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read the first dataset matching ``pattern`` under ``root`` as Parquet."""
    return spark.read.parquet(find_matching(spark, root, pattern))


def write_versioned(df: DataFrame, base: str, name: str, fmt: str = "parquet",
                    run_ts: datetime | None = None) -> str:
    """Write the snapshot ``name_YYYYmmdd_HHMM`` (snappy Parquet, CSV with header, or JSON
    lines); existing data is never overwritten. The stable name resolves to the newest
    snapshot through ``read_latest``. Returns the snapshot path."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {sorted(FORMATS)}")
    stamp = (run_ts or datetime.now()).strftime("%Y%m%d_%H%M")
    snap = f"{base.rstrip('/')}/{name}_{stamp}"
    writer = df.write.mode("errorifexists").format(FORMATS[fmt])
    if fmt == "csv":
        writer = writer.option("header", True)
    if fmt == "parquet":
        writer = writer.option("compression", "snappy")
    writer.save(snap)
    return snap


def read_latest(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest ``name_YYYYmmdd_HHMM`` snapshot under ``base`` (the stable name)."""
    path = find_latest(spark, base, name)
    reader = spark.read.format(FORMATS[fmt])
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(path)


def find_latest(spark: SparkSession, base: str, name: str) -> str:
    """Path of the newest finished snapshot; one that an interrupted write left behind has no success marker."""
    fs, root = _fs(spark, base)
    marker = spark._jvm.org.apache.hadoop.fs.Path
    snaps = sorted(st.getPath().toString() for st in fs.listStatus(root)
                   if fnmatch.fnmatch(st.getPath().getName(), f"{name}_[0-9]*_[0-9]*")
                   and fs.exists(marker(st.getPath(), "_SUCCESS")))
    if not snaps:
        raise FileNotFoundError(f"no finished snapshot of {name!r} under {base}")
    return snaps[-1]
