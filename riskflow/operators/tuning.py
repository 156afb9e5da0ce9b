"""Seeded random search over estimator settings, each scored by a distributed evaluation."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def sample_settings(space: dict[str, tuple], trials: int, seed: int = 42) -> list[dict]:
    """``space`` maps a parameter to ("int", lo, hi), ("uniform", lo, hi), ("log", lo, hi) or
    ("choice", [values]). Draws are seeded, so the same trials come back on every run."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        s = {}
        for name, spec in space.items():
            kind = spec[0]
            if kind == "int":
                s[name] = int(rng.integers(spec[1], spec[2] + 1))
            elif kind == "uniform":
                s[name] = float(rng.uniform(spec[1], spec[2]))
            elif kind == "log":
                s[name] = float(math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2]))))
            elif kind == "choice":
                s[name] = spec[1][int(rng.integers(0, len(spec[1])))]
            else:
                raise ValueError(f"unknown kind {kind!r} for {name}")
        out.append(s)
    return out


def tune(spark: SparkSession, evaluate: Callable[[dict], float], space: dict[str, tuple], trials: int = 25,
         seed: int = 42) -> DataFrame:
    """Evaluate every sampled setting (each evaluation is its own Spark job graph); return
    (trial, params, score, is_best) with the best score marked, the earlier trial on a tie."""
    settings = sample_settings(space, trials, seed)
    rows = []
    for i, s in enumerate(settings):
        try:
            score = float(evaluate(s))
        except Exception:  # a failing setting is recorded, not fatal
            score = float("nan")
        rows.append((i, {k: str(v) for k, v in s.items()}, None if math.isnan(score) else score))
    valid = [r for r in rows if r[2] is not None]
    best = max(valid, key=lambda r: (r[2], -r[0]))[0] if valid else None
    return spark.createDataFrame([(i, p, sc, i == best) for i, p, sc in rows],
                                 "trial int, params map<string,string>, score double, is_best boolean")
