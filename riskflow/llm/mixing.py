"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often as allowed. A document
finishes at its source's words so far divided by the source's target, so all sources reach their
targets at the same virtual time. Sorting all queues by that time and cutting at the total budget
gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.functions.ordering import global_rank
from riskflow.functions.stages import store
from riskflow.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input.
BUDGET = 1.5
#: Most often that a document is taken.
REPEATS = 2
#: Words are runs of anything but blanks and ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"
#: A source's queue is summed in two to the power of this many parts.
_QUEUE_BITS = 10


def word_count(text: Column | str = "text") -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   repeats: int = REPEATS) -> DataFrame:
    """Share ``budget`` times all words among the sources by weight, none above ``repeats`` times its own.

    ``sizes`` has ``source`` and ``size``. Returns ``source``, ``source_size``, ``target``. A null
    source is a source of its own, last in order. What a capped source leaves goes to the others by
    weight: sources are capped in the order of words per weight, while their even share exceeds their cap.
    """
    every = Window.partitionBy(F.lit(0))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumns({"weight": weight, "cap": F.col("source_size") * repeats})
    earlier = every.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    total = F.sum("source_size").over(every) * budget
    left = total - F.sum("cap").over(earlier) + F.col("cap")
    weight_left = F.sum("weight").over(every) - F.sum("weight").over(earlier) + F.col("weight")
    sources = sources.withColumn("capped", F.col("cap") / F.col("weight") <= left / weight_left)
    free = total - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0)).over(every)
    free_weight = F.sum(F.when(F.col("capped"), 0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * free / F.nullif(free_weight, F.lit(0)))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Decide how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (of the source) and ``copies`` (0 to
    ``REPEATS``), replacing columns of these names. The order within a source depends on ``seed``,
    doc_id and text alone, so reruns agree. Every row queues for itself, repeated rows too. Null texts have no words;
    they and empty texts follow the order of their queue. Without any words nothing is taken.
    """
    added = ("size", "source_size", "target", "copies")
    return _queued(docs, seed).select(*[c for c, name in zip(_own(docs), docs.columns, strict=True) if name not in added],
                                      "size", "source_size", "target", F.size("_finish").alias("copies"))


def take_mix(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mix itself, in the order of finish times: each document as often as it is taken, all its columns unchanged.

    Any stretch of the result holds the sources in about their shares.
    """
    return _queued(docs, seed).withColumn("_time", F.explode("_finish")).orderBy("_time", "_place").select(*_own(docs))


def _own(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` in what ``_queued`` returns, where they have numbers for names."""
    return [F.col(f"_own{i}").alias(name) for i, name in enumerate(docs.columns)]


def _queued(docs: DataFrame, seed: int) -> DataFrame:
    """The rows of ``docs``, their source's figures, and ``_finish``: the finish times at which the mix takes each."""
    renamed = docs.toDF(*[f"_own{i}" for i in range(len(docs.columns))])
    doc_id, source, text = (F.col(f"_own{docs.columns.index(c)}") for c in ("doc_id", "source", "text"))
    place = F.xxhash64(F.lit(seed), doc_id, text)
    queued = renamed.select("*", doc_id.alias("doc_id"), source.alias("source"), word_count(text).alias("size"), place.alias("_place")) \
        .withColumn("_part", F.shiftright("_place", 64 - _QUEUE_BITS))
    slim = store(queued.select("doc_id", "source", "size", "_place", "_part"), "queues")
    targets = source_targets(slim)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = slim.groupBy("source", "_part").agg(F.sum("size").alias("n")) \
        .select("source", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    parts = store(parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source"))
                  .select("p.*", "source_size", "target"), "queue-parts").withColumnsRenamed(
                      {"source": "_source", "_part": "_queue_part"})

    def timed(queues: DataFrame) -> DataFrame:
        order = Window.partitionBy("_source", "_queue_part").orderBy("_place", "doc_id") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        joined = queues.join(parts, F.expr("source <=> _source and _part = _queue_part"))
        words = joined.withColumn("_words", F.col("_before") + F.sum("size").over(order))
        finish = [(F.col("_words") + F.col("source_size") * i) / F.nullif(F.col("target"), F.lit(0.0)) for i in range(REPEATS)]
        return words.withColumn("_finish", F.array_compact(F.array(*finish)))

    times = timed(slim).select("size", F.explode("_finish").alias("finish")).groupBy("finish").agg(F.sum("size").alias("size"))
    last = _cut_time(times, slim.agg(F.sum("size")).first()[0] or 0)
    return timed(queued).withColumn("_finish", F.filter("_finish", lambda time: time <= last))


def _cut_time(times: DataFrame, words: int) -> float:
    """The latest ``finish`` up to which all queues together stay within the budget; below all times if the first exceeds it."""
    sorted_times = global_rank(times, ["finish"], running={"upto": F.col("size")})
    last = sorted_times.where(F.col("upto") <= words * BUDGET).agg(F.max("finish")).first()[0]
    return -1.0 if last is None else last


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document under ``root``."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
