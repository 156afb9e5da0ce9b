"""Near-duplicate documents by bottom-k sketches.

One hash function orders all five-word shingles; a document's sketch is the ``k`` smallest hashes
of its set. Inverted lists over the sketch values propose partners, the sketch of the union
estimates their similarity, and the full shingle sets decide. Documents with equal sets are
represented by one of them, so copies never meet as pairs.

A similar pair shares most of its two sketches. Hence a document is listed only under its rarest
values: if two sketches share at least ``SHARED`` values, they share one of the
``k - SHARED + 1`` rarest of either. That keeps widespread passages out of the lists. At exactly
75 % similarity a pair shares fewer than 13 of 32 values with a chance of 8 in a million.

Linking runs in two rounds. First every document meets one member of its lists: of each list's
most typical member, whose sketch values are the most widespread, the one that looks most like it.
In a group of edited copies that is the original or a light edit, which nearly all link with. Then members of one list that are still apart are compared, all of them,
so that no link between different components is lost while a large group of near copies costs
one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.functions.stages import store
from riskflow.llm.components import connected_components
from riskflow.llm.words import mix, shingle_sets, split
from riskflow.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 32
SHARED = 13
#: Estimates this much under the threshold, about 4 standard deviations, still go to the exact test.
ESTIMATE_MARGIN = 0.3
#: The second round compares larger samples, with a smaller margin where they are not the whole set.
SAMPLE_SIZE = 256
SAMPLE_MARGIN = 0.12
#: Sets in one block of the second round.
BLOCK_SETS = 1024


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose lower-cased five-word shingle sets are at least ``percent`` % similar.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id that
    links reach) and ``kept`` (true for that document). A text of one to four words is one shingle;
    a null or wordless text has none and links with nothing. Rows without doc_id are compared with
    nothing: their component is null and they are kept. Rows that repeat a doc_id share its group.
    Columns of ``docs`` other than ``doc_id`` and ``text`` are not read.
    """
    return _grouped(docs, percent).drop("text_hash")


def _grouped(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The groups of ``near_duplicates``, with the ``text_hash`` that tells rows of one doc_id apart."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = store(docs.mapInArrow(_sketch, "doc_id long, text_hash long, n_shingles long, set_id long, "
                                              "sketch array<long>"), "sketches")
    sets = store(sketched.where("doc_id is not null and n_shingles > 0").groupBy("set_id", "n_shingles")
                 .agg(F.min(F.struct("doc_id", "text_hash", "sketch")).alias("first"))
                 .select("set_id", "n_shingles", "first.*"), "shingle-sets")
    lists = store(_inverted_lists(sets), "inverted-lists")
    listed = lists.select("set_id").distinct()
    texts = store(docs.join(sets.join(listed, "set_id").select("doc_id", "text_hash", "set_id"),
                            ["doc_id", "text_hash"]).select("set_id", "text").dropDuplicates(["set_id"]), "listed-texts")
    sketches = sets.select("set_id", "sketch")

    leaders = lists.groupBy("value").agg(F.max_by("set_id", F.struct("typical", "set_id")).alias("b"))
    met = store(lists.join(leaders, "value").select("set_id", F.col("b").alias("leader")).distinct(), "met")
    pairs = met.where("set_id <> leader").toDF("a", "b")
    nearest = _estimated(pairs, sketches, percent).groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    links = store(_confirmed(nearest, texts, percent), "first-links")

    joined = connected_components(links)
    links = links.unionByName(_confirmed(_still_apart(met, texts, joined, percent), texts, percent))

    group = connected_components(links)
    grouped = sets.select("set_id", "doc_id").join(group.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("set_id", "component_id")
    return (sketched.join(labels, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all columns; of repeated rows, one stays."""
    dropped = _grouped(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct()
    same = (F.col("doc_id") == F.col("dropped_id")) & (F.xxhash64("text") == F.col("dropped_hash"))
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, words in split(batch["text"], lower=True) for s in shingle_sets(words, SHINGLE_WORDS)]
        size = np.fromiter(map(len, sets), np.int64, len(sets))
        every = np.concatenate([*sets, np.zeros(1, np.uint64)])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(every + np.uint64(1)))])
        end = np.cumsum(size)
        set_id = mix(total[end] - total[end - size] + size.astype(np.uint64))
        kept = np.minimum(size, SKETCH_SIZE)
        sketch = np.concatenate([*(s[:SKETCH_SIZE] for s in sets), np.zeros(0, np.uint64)])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(size), pa.array(set_id.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()),
                                      pa.array(sketch.view(np.int64)))],
            ["doc_id", "text_hash", "n_shingles", "set_id", "sketch"])


def _inverted_lists(sets: DataFrame) -> DataFrame:
    """Each set under its rarest sketch values, where another set has them too.

    Columns ``value``, ``set_id``, ``n_shingles`` and ``typical``, how often all sets hold the sketch values of this one.
    """
    postings = sets.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count("*").alias("listed")).where("listed > 1")
    # Any partner has at least three quarters of a set; smaller sets are sketched whole.
    common = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * 0.75)) - 1
    most_common_first = Window.partitionBy("set_id").orderBy(F.desc("listed"), "value")
    return (postings.join(shared, "value").withColumn("place", F.row_number().over(most_common_first))
            .withColumn("typical", F.sum("listed").over(Window.partitionBy("set_id")))
            .where(F.col("place") > common).select("value", "set_id", "n_shingles", "typical"))


def _still_apart(met: DataFrame, texts: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that met the same list leader, lie in different components and look similar enough.

    Sets under one sketch value share its leader, so no candidate is missed. The sets of a leader are
    dealt to blocks, and every two blocks are compared as matrices in one task: a task's memory is
    bounded and dissimilar pairs never become rows.
    """
    members = store(met.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")), "met")
    split_groups = members.groupBy("leader").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                                 F.max("component").alias("high")).where("low <> high")
    samples = texts.mapInArrow(_sample, "set_id long, n long, sample array<long>")
    dealt = (members.join(split_groups.select("leader", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks")), "leader")
             .join(samples, "set_id").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(group: pa.Table) -> pa.Table:
        block, high = (group[c].to_numpy() for c in ("block", "high"))
        low = group.filter(pa.array(block == group["low"].to_numpy()))
        return _similar_pairs(low, group.filter(pa.array(block == high)), percent / 100)

    return dealt.select("leader", "low", "high", "block", "set_id", "component", "n", "sample") \
        .groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``SAMPLE_SIZE`` smallest shingle hashes of each text: all of them for most texts."""
    for batch in batches:
        sets = [s for _, words in split(batch["text"], lower=True) for s in shingle_sets(words, SHINGLE_WORDS)]
        sample = pa.array([s[:SAMPLE_SIZE].view(np.int64) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array([len(s) for s in sets], pa.int64()), sample],
                                         ["set_id", "n", "sample"])


def _similar_pairs(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Pairs of different components whose similarity, estimated on the union of their samples, may reach the threshold."""
    ids, component, n = (([t[c].to_numpy() for t in (left, right)]) for c in ("set_id", "component", "n"))
    lists = [t["sample"].combine_chunks() for t in (left, right)]
    size = [np.diff(x.offsets.to_numpy()) for x in lists]
    values = [x.flatten().to_numpy().view(np.uint64) for x in lists]
    row = [np.repeat(np.arange(len(s)), s) for s in size]
    common = np.intersect1d(*values)
    marks = []
    for v, r, s in zip(values, row, size, strict=True):
        at = np.minimum(np.searchsorted(common, v), max(len(common) - 1, 0))
        hit = common[at] == v if len(common) else np.zeros(len(v), bool)
        marks.append((r[hit], at[hit], len(s)))
    shared = np.zeros((len(size[0]), len(size[1])), np.float32)
    for start in range(0, len(common), 4096):
        part = []
        for r, at, rows in marks:
            matrix = np.zeros((rows, min(4096, len(common) - start)), np.float32)
            inside = (at >= start) & (at < start + 4096)
            matrix[r[inside], at[inside] - start] = 1
            part.append(matrix)
        shared += part[0] @ part[1].T
    # Below the smaller of the two samples' ends, both samples are complete.
    whole = np.uint64(2 ** 64 - 1)
    ends = [np.where(m > s, v[np.cumsum(s) - 1], whole) for m, s, v in zip(n, size, values, strict=True)]
    below = [np.stack([np.searchsorted(v[a:a + s], np.minimum(end, ends[1 - side]), "right")
                       for a, s, end in zip(np.cumsum(size[side]) - size[side], size[side], ends[side], strict=True)])
             for side, v in enumerate(values)]
    union = below[0] + below[1].T - shared
    cut = np.minimum(ends[0][:, None], ends[1][None, :]) != whole
    near = shared >= (threshold - SAMPLE_MARGIN * cut) * union - 1e-3
    near &= component[0][:, None] != component[1][None, :]
    a, b = np.nonzero(near)
    a, b = ids[0][a], ids[1][b]
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _estimated(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose similarity, estimated on the sketch of the union, may reach the threshold."""
    with_a = pairs.join(sketches.select(F.col("set_id").alias("a"), F.col("sketch").alias("sa")), "a")
    both = with_a.join(sketches.select(F.col("set_id").alias("b"), F.col("sketch").alias("sb")), "b")
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(F.array_intersect("sa", "sb"), "union"))
    return (both.withColumn("union", union).withColumn("estimate", shared / F.size("union"))
            .where(F.col("estimate") >= percent / 100 - ESTIMATE_MARGIN).select("a", "b", "estimate"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([s for _, words in split(batch[c], lower=True) for s in shingle_sets(words, SHINGLE_WORDS)]
                     for c in ("ta", "tb"))
            same = []
            for x, y in zip(*sides, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    with_a = pairs.select("a", "b").join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("ta")), "a")
    return with_a.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("tb")), "b") \
        .mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``."""
    return near_duplicates(read_table(spark, root, "documents"))
