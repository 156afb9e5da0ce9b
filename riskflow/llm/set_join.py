"""Similarity join of documents by their three-word shingles, exact at a high threshold.

Two sets that are 90 % similar differ in few shingles. The universe of shingle hashes is cut into more ranges than
that, so at least one range holds the same shingles in both sets (the pigeonhole principle): documents are
listed under a hash of what they hold in each range, and only documents of one list can be similar. How many ranges
are needed depends on the size of the sets; sizes are grouped in bands, and a set near the end of its band is also
listed by the ranges of the next.

Some contents are so widespread that listing them tells little: an empty range, or one full of a common notice.
A list that is longer than one block of comparisons costs more than the other way to meet, so documents leave it and
are listed instead under their other ranges with one shingle left out. With ``w`` such ranges in a document, the first
``2 w`` ranges with one shingle left out make up for them: a similar pair that met in none of the remaining
lists would differ by two shingles in ``w`` ranges and by one in all others, which is more than it may.
A document most of whose ranges are widespread has many near copies and stays in their lists too.

Every document is compared with the first member of its lists that it shares most of them with. Members of one list
that are still apart afterwards are all compared with each other, block by block, on their full sets. A large group of near copies thus
costs about one comparison per member, and no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.stages import store
from riskflow.llm.components import connected_components
from riskflow.llm.words import mix, shingle_sets, split
from riskflow.sources.tables import read_table

SHINGLE_WORDS = 3
#: Sets, and shingles of all its sets, that one block of comparisons holds on either side.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 19
#: Shared shingles that one matrix product counts.
_STRIP = 4096


def size_bands(percent: int) -> np.ndarray:
    """Smallest set size of each band. Partners of a set lie in its own band or in one beside it."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 10_000 // percent ** 2))
    return np.array(starts, np.int64)


def range_counts(percent: int) -> np.ndarray:
    """Per band, one more than the shingles in which two similar sets can differ if the larger is of that band."""
    largest = size_bands(percent)[1:] - 1
    return 2 * largest * (100 - percent) // (100 + percent) + 1


def _range_sums(shingles: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each range of the sorted hashes begins, and the sum that stands for what it holds."""
    place = (shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    start = np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))))
    return start, total[start[1:]] - total[start[:-1]]


def _names(ranges: int, number: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return mix(mix(sums) + number.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(ranges)).view(np.int64)


def range_keys(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """Hashes of what a set holds in each range: by the ranges of its own band and, if partners may lie there, of the next."""
    starts, counts = size_bands(percent), range_counts(percent)
    band = int(np.searchsorted(starts, len(shingles), "right")) - 1
    wanted = counts[band:band + 1 + (100 * len(shingles) >= percent * starts[band + 1])]
    return [_names(int(n), np.arange(n), _range_sums(shingles, int(n))[1]) for n in wanted]


def shortened_keys(shingles: np.ndarray, ranges: int, first: int) -> np.ndarray:
    """Hashes of what a set holds in each of its ``first`` ranges when one shingle is left out."""
    start, sums = _range_sums(shingles, ranges)
    inside = shingles[:start[first]]
    number = np.repeat(np.arange(first), np.diff(start[:first + 1]))
    return _names(ranges, number, sums[number] - mix(inside + np.uint64(1)))


def similar_groups(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Group documents whose sets of lower-cased three-word shingles are at least ``percent`` % similar (Jaccard).

    Returns per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.
    A text of one or two words is one shingle; a null or wordless text has none and links with nothing. Rows without doc_id
    are compared with nothing and have no component. Repeated rows have equal sets and share a group; rows of one doc_id
    with different texts are grouped by their texts. Other columns are not read. An empty table gives an empty table.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, words in split(batch["text"], lower=True) for s in shingle_sets(words, SHINGLE_WORDS)]
            names = [int(mix(mix(s + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0])
                     for s in sets]
            keys = [range_keys(s, percent) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()),
                 pa.array(keys, pa.list_(pa.list_(pa.int64())))], ["doc_id", "text_hash", "n_shingles", "set_id", "keys"])

    described = store(docs.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set_id long, "
                                                "keys array<array<long>>"), "shingle-ranges")
    sets = store(described.where("doc_id is not null and n_shingles > 0").groupBy("set_id")
                 .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "keys")).alias("first"))
                 .select("set_id", "first.*"), "distinct-sets")
    lists = _lists(docs, sets)
    shingles = _shingles(docs, sets.join(lists.select("set_id").distinct(), "set_id"))
    leaders = lists.groupBy("value").agg(F.min("set_id").alias("leader"))
    met = store(lists.join(leaders, "value").groupBy("set_id", "leader").agg(F.count("*").alias("shared")), "met")

    nearest = met.where("set_id <> leader").groupBy("set_id").agg(F.max_by("leader", F.struct("shared", "leader")).alias("b"))
    links = store(_nodes(_similar(nearest.withColumnRenamed("set_id", "a"), shingles, percent), sets), "first-links")
    apart = _still_apart(met, shingles, _components(sets, links), percent)
    groups = _components(sets, links.unionByName(_nodes(apart, sets)))
    return described.join(groups.select("set_id", F.col("component.doc_id").alias("component_id")), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _shingles(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``sets`` with their ``shingles``, read from the text of their first document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for _, words in split(batch["text"], lower=True) for s in shingle_sets(words, SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(found, pa.list_(pa.int64()))], ["set_id", "shingles"])

    texts = docs.join(sets.select("doc_id", "text_hash", "set_id"), ["doc_id", "text_hash"]).select("set_id", "text")
    return store(texts.dropDuplicates(["set_id"]).mapInArrow(read, "set_id long, shingles array<long>"), "listed-sets")


def _lists(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id`` under every ``value`` where it can meet a similar set."""
    every = sets.select("set_id", F.posexplode("keys").alias("side", "keys")) \
        .select("set_id", "side", F.size("keys").alias("ranges"), F.explode("keys").alias("value"))
    shared = every.groupBy("value").agg(F.count("*").alias("listed")).where("listed > 1")
    lists = store(every.join(shared, "value"), "lists")
    widespread = store(lists.where(F.col("listed") > BLOCK_SETS).groupBy("set_id", "side", "ranges")
                       .agg(F.count("*").alias("widespread")), "widespread")
    if widespread.isEmpty():
        return lists.select("set_id", "value")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, ranges, first, shingles in zip(*(batch[c] for c in ("set_id", "ranges", "first", "shingles")), strict=True):
                keys = shortened_keys(shingles.values.to_numpy().view(np.uint64), ranges.as_py(), first.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), set_id.as_py())), pa.array(keys)], ["set_id", "value"])

    first = F.least(2 * F.col("widespread"), "ranges").cast("int").alias("first")
    shortened = store(_shingles(docs, sets.join(widespread.select("set_id").distinct(), "set_id"))
                      .join(widespread.select("set_id", "ranges", first), "set_id")
                      .mapInArrow(shorten, "set_id long, value long").distinct(), "shortened")
    met = every.select("set_id", "value").join(shortened.select("value").distinct(), "value", "left_semi").unionByName(shortened)
    crowd = widespread.select("set_id", "side", "widespread")
    stay = lists.join(crowd, ["set_id", "side"], "left").where(
        (F.col("listed") <= BLOCK_SETS) | (2 * F.col("widespread") > F.col("ranges")))
    return store(stay.select("set_id", "value").unionByName(met).distinct(), "lists")


def _similar(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that reach the threshold."""
    with_a = pairs.select("a", "b").join(shingles.toDF("a", "sa"), "a")
    both = F.size(F.array_intersect("sa", "sb"))
    return with_a.join(shingles.toDF("b", "sb"), "b") \
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b")


def _nodes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets as nodes that sort by their smallest doc_id."""
    node = sets.select("set_id", F.struct("doc_id", "set_id").alias("node"))
    return pairs.join(node.toDF("a", "na"), "a").join(node.toDF("b", "nb"), "b").select(F.col("na").alias("a"), F.col("nb").alias("b"))


def _components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Every set with its ``component``, the smallest node that it reaches."""
    found = connected_components(links).select(F.col("node.set_id").alias("set_id"), "component")
    return sets.select("set_id", F.struct("doc_id", "set_id").alias("node")).join(found, "set_id", "left") \
        .select("set_id", F.coalesce("component", "node").alias("component"))


def _still_apart(met: DataFrame, shingles: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Similar pairs of sets that share a list and lie in different components.

    Sets of one list met its leader. The sets of a leader are dealt to blocks of bounded size, and every two blocks are
    compared in one task, so that no task grows with a list and only similar pairs become rows.
    """
    members = store(met.select("set_id", "leader").join(groups, "set_id")
                    .join(shingles.select("set_id", F.size("shingles").alias("n")), "set_id"), "members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES))
    divided = members.groupBy("leader").agg(blocks.alias("blocks"), F.min("component").alias("low"),
                                            F.max("component").alias("high")).where("low <> high").select("leader", "blocks")
    dealt = (members.join(divided, "leader").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                     "set_id", F.xxhash64("component").alias("component"))
             .join(shingles, "set_id"))

    def compare(group: pa.Table) -> pa.Table:
        block, low, high = (group[c].to_numpy() for c in ("block", "low", "high"))
        return _similar_pairs(group.filter(pa.array(block == low)), group.filter(pa.array(block == high)), percent)

    return dealt.groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _similar_pairs(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Pairs of sets that reach the threshold: as many as it takes to connect all components that such pairs connect."""
    ids, component = (([t[c].to_numpy() for t in (left, right)]) for c in ("set_id", "component"))
    lists = [t["shingles"].combine_chunks() for t in (left, right)]
    size = [np.diff(x.offsets.to_numpy()) for x in lists]
    values = [x.flatten().to_numpy() for x in lists]
    common = np.intersect1d(*values)
    marks = []
    for v, s in zip(values, size, strict=True):
        row, at = np.repeat(np.arange(len(s)), s), np.minimum(np.searchsorted(common, v), max(len(common) - 1, 0))
        hit = common[at] == v if len(common) else np.zeros(len(v), bool)
        order = np.argsort(at[hit], kind="stable")
        marks.append((row[hit][order], at[hit][order], len(s)))
    shared = np.zeros((len(size[0]), len(size[1])), np.int32)
    for start in range(0, len(common), _STRIP):
        part = []
        for row, at, rows in marks:
            inside = slice(*np.searchsorted(at, (start, start + _STRIP)))
            matrix = np.zeros((rows, _STRIP), np.float32)
            matrix[row[inside], at[inside] - start] = 1
            part.append(matrix)
        shared += (part[0] @ part[1].T).astype(np.int32)
    near = 100 * shared.astype(np.int64) >= percent * (size[0][:, None] + size[1][None, :] - shared)
    a, b = _connecting(near & (component[0][:, None] != component[1][None, :]), *component)
    a, b = ids[0][a], ids[1][b]
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _connecting(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of a spanning forest over the components ``left`` of the rows and ``right`` of the columns."""
    _, number = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = number[:len(left)], number[len(left):]
    new, found = np.ones(number.max(initial=-1) + 1, bool), [np.zeros((2, 0), np.int64)]
    for seed in range(len(new)):
        waiting = [seed] if new[seed] else []
        new[seed] = False
        while waiting:
            component = waiting.pop()
            for matrix, own, other, turn in ((near, left, right, 1), (near.T, right, left, -1)):
                rows = np.flatnonzero(own == component)
                columns = np.flatnonzero(matrix[rows].any(axis=0) & new[other])
                reached, first = np.unique(other[columns], return_index=True)
                if len(reached):
                    ends = columns[first]
                    found.append(np.stack((rows[matrix[np.ix_(rows, ends)].argmax(axis=0)], ends))[::turn])
                    new[reached] = False
                    waiting += reached.tolist()
    return tuple(np.concatenate(found, axis=1))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents under ``root`` that are 90 % similar."""
    return similar_groups(read_table(spark, root, "documents"))
