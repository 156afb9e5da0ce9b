"""Derived tables that several jobs start from, computed once per session.

They are stored as Parquet in the session's shared folder (``functions.stages``): later jobs read
only the columns they need, and a lost executor does not force recomputation from the raw events.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskflow.functions.stages import store

_KEPT: dict[tuple, tuple[SparkSession, tuple, Any]] = {}


def folder_state(spark: SparkSession, root: str) -> tuple:
    """Names, lengths and change times of what lies in ``root``: different once an input has changed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    entries = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries))


def keep(spark: SparkSession, name: str, root: str, build: Callable[[], Any]) -> Any:
    """``build()``, made anew only when the tables under ``root`` have changed since."""
    state = folder_state(spark, root)
    session, seen, value = _KEPT.get((name, root), (None, None, None))
    if session is not spark or seen != state:
        value = build()
        _KEPT[name, root] = spark, state, value
    return value


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` as stored in the shared folder."""
    return store(df, name)


def reuse(spark: SparkSession, key: tuple[str, str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` derives for ``key``, a name and the folder of its inputs, stored once."""
    name, root = key
    return keep(spark, name, root, lambda: materialize(build(), name))


def forget() -> None:
    """Derive all tables anew."""
    _KEPT.clear()
