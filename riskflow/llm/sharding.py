"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a 64-bit key: the text's hash, then that of the document id. Splitters that cut
the order into shards are found by counting. Each round sums the bytes below candidate boundaries
that divide the key ranges still in question, and keeps the ranges that hold a cut, until every
range is small against a shard. Then the rows move once.

Copies of one text stand next to each other, and a text that many documents share is still cut
where a shard is full, because their ids differ.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.functions.stages import store
from riskflow.sources.tables import read_table

SHARDS = 24
#: A splitter may miss its place by this part of a shard, or by one document if that is larger.
TOLERANCE = 0.001
#: The low bits of a key, those of the document id.
_ID_BITS = 24
#: Each round returns at most about 2 ** 17 sums to the driver, for any number of rows.
_COUNTER_BITS = 17


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus 8 for its id; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def _key() -> Column:
    ids = (1 << _ID_BITS) - 1
    return F.xxhash64("text").bitwiseAND(F.lit(~ids)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(ids)))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal all rows to ``shards`` shards of near-equal bytes.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0; columns of
    these names in ``docs`` are replaced. Null texts and ids are ordinary values. Rows equal in
    doc_id and text have one key and stay in one shard. An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    keys = store(docs.select(_key().alias("key"), text_bytes().alias("size")), "shard-keys")
    # Numbering runs in pieces, several to a shard where the cluster has more partitions than shards.
    pieces = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    splitters = find_splitters(keys, shards * pieces)
    piece = _piece_of(F.col("key"), splitters, pieces)
    counts = {r["piece"]: r["n"] for r in keys.groupBy(piece.alias("piece")).agg(F.count("*").alias("n")).collect()}
    before = []
    for shard in range(shards):
        sizes = [counts.get(shard * pieces + i, 0) for i in range(pieces)]
        before += [0, *accumulate(sizes[:-1])]
    order = Window.partitionBy("_piece").orderBy("_key", "doc_id")
    return (docs.withColumn("_key", _key()).withColumn("_piece", _piece_of(F.col("_key"), splitters, pieces))
            .withColumns({"shard": F.floor(F.col("_piece") / pieces).cast("int"),
                          "slot": F.row_number().over(order) - 1 + F.element_at(_longs(before), F.col("_piece") + 1)})
            .drop("_key", "_piece"))


def find_splitters(keys: DataFrame, parts: int) -> list[int]:
    """The ``parts - 1`` smallest keys of all parts but the first, for parts of near-equal ``size``."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    step = max(3, _COUNTER_BITS - parts.bit_length())
    wanted = [total * i / parts for i in range(1, parts)]
    # Per splitter, while in question: the range's prefix and the bytes below it.
    splitters: list[int] = [0] * len(wanted)
    open_ranges: dict[int | None, list[int]] = {None: list(range(len(wanted)))}
    below: dict[int | None, int] = {None: 0}
    bits = 0
    while open_ranges and total:
        bits, parent = min(64, bits + step), bits
        rows = keys if parent == 0 else keys.where(F.shiftright("key", 64 - parent).isin(list(open_ranges)))
        cell = F.shiftright("key", 64 - bits)
        sums = sorted((r["cell"], r["size"]) for r in rows.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size")).collect())
        cells_of: dict[int | None, list[tuple[int, int]]] = {}
        for c, s in sums:
            cells_of.setdefault(c >> (bits - parent) if parent else None, []).append((c, s))
        next_ranges, next_below = {}, {}
        for prefix, who in open_ranges.items():
            cells = cells_of[prefix]
            ends = list(accumulate((s for _, s in cells), initial=below[prefix]))[1:]
            for i in who:
                at = min(bisect_left(ends, wanted[i]), len(cells) - 1)
                c, s = cells[at]
                if s <= TOLERANCE * total / parts or bits == 64:
                    nearer_start = wanted[i] - (ends[at] - s) < ends[at] - wanted[i]
                    splitters[i] = (c if nearer_start else c + 1) << (64 - bits)
                else:
                    next_ranges.setdefault(c, []).append(i)
                    next_below[c] = ends[at] - s
        open_ranges, below = next_ranges, next_below
    return [min(s, (1 << 63) - 1) for s in splitters]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _piece_of(key: Column, splitters: list[int], pieces: int) -> Column:
    """Number of splitters at or below ``key``: first among the shards', then within the shard."""
    shard = sum((F.when(key >= F.lit(s), 1).otherwise(0) for s in splitters[pieces - 1::pieces]), F.lit(0))
    if pieces == 1:
        return shard
    inner = F.array(*[_longs(splitters[i:i + pieces - 1]) for i in range(0, len(splitters), pieces)])
    return shard * pieces + F.size(F.filter(F.element_at(inner, shard + 1), lambda s: s <= key))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document under ``root``, with its size and a checksum of its text."""
    # Both figures are taken before the rows move, so that the texts need not.
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
