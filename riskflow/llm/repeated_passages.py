"""Removal of passages that an earlier document already has.

A passage is a run of ``WINDOW`` consecutive words. Hashing every run of every text would move the
corpus several times over, so the search starts from anchors: runs of 20 words at positions that
form a difference cover modulo 31. For any two positions some offset below 31 takes both into the
cover, so two equal windows always contain one anchor that both texts have hashed.

Anchors that occur once rule their surroundings out. What is left is extended to full windows,
each of which belongs to the smallest doc_id that has it; everyone else loses the words. Both
questions are counts and minima by hash, which combine before the shuffle, so that a passage in a
third of all documents costs one row per task. Texts are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.stages import store
from riskflow.llm.words import Words, split, windows
from riskflow.sources.tables import read_table

WINDOW = 50
PERIOD = 31
#: Every difference modulo 31 is that of two of these.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every word covered by a 50-word window that also starts in a document with a smaller doc_id.

    Windows are judged on the input texts, not on what is left of them. Returns ``doc_id``, ``kept``
    (the kept words joined by one space; the text has no other white space), ``n_words`` and
    ``n_removed``, a row per row of ``docs``. Texts that are null, empty or shorter than a window
    keep all their words. Rows without doc_id have no place in the order: they keep all, and
    remove nothing elsewhere. Rows that share a doc_id do not remove each other's words.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    anchors = known.mapInArrow(_anchors, "doc_id long, hash long")
    unique = store(anchors.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
                   .groupBy("doc_id").agg(F.collect_list("hash").alias("unique")), "unique-anchors")
    searched = docs.join(unique, "doc_id", "left")
    owned = (searched.where("doc_id is not null").mapInArrow(_candidates, "doc_id long, hash long")
             .groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
             .groupBy("doc_id").agg(F.collect_list("hash").alias("owned")))
    return searched.join(owned, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept string")


def _found(batch: pa.RecordBatch, at: int, words: Words, start: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """``doc_id`` and ``hash`` of runs that begin at the words ``start`` of the texts from row ``at`` on."""
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_arrays([pa.array(ids[at + words.text_of_word()[start]], pa.int64()),
                                       pa.array(hashes.view(np.int64))], ["doc_id", "hash"])


def _anchor_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    start, hashes = windows(words, ANCHOR)
    place = start - words.bounds[words.text_of_word()[start]]
    covered = _IN_COVER[place % PERIOD]
    return start[covered], hashes[covered]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in split(batch["text"]):
            yield _found(batch, at, words, *_anchor_runs(words))


def _candidate_windows(words: Words, unique: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows with an anchor that is not among ``unique``, those which the corpus has once."""
    start, hashes = _anchor_runs(words)
    repeated = start[~np.isin(hashes, unique)]
    opens = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(opens, np.maximum(repeated - (PERIOD - 1), 0), 1)
    np.add.at(opens, repeated + 1, -1)
    start, hashes = windows(words, WINDOW)
    near = np.cumsum(opens)[start] > 0
    return start[near], hashes[near]


def _with_lists(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and where each row's begin."""
    lists = batch[column].fill_null([]) if batch[column].null_count else batch[column]
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy().view(np.uint64), offsets


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """Blocks of texts with their candidate windows."""
    values, offsets = _with_lists(batch, "unique")
    for at, words in split(batch["text"]):
        to = at + len(words.bounds) - 1
        yield at, words, *_candidate_windows(words, values[offsets[at]:offsets[to]])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words, start, hashes in _blocks(batch):
            yield _found(batch, at, words, start, hashes)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owned, offsets = _with_lists(batch, "owned")
        known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        n_words, n_removed, kept = [], [], []
        for at, words, start, hashes in _blocks(batch):
            text = words.text_of_word()
            rows = len(words.bounds) - 1
            # A window is one text's own if this text's list has it: compare pairs of text and hash.
            owner = np.repeat(np.arange(rows), np.diff(offsets[at:at + rows + 1]))
            own = owned[offsets[at]:offsets[at + rows]]
            lost = start[~_has_pair(text[start], hashes, owner, own) & known[at + text[start]]]
            cover = np.zeros(len(text) + 1, np.int64)
            np.add.at(cover, lost, 1)
            np.add.at(cover, lost + WINDOW, -1)
            removed = np.cumsum(cover)[:-1] > 0
            data = words.data.tobytes()
            for a, b in zip(words.bounds, words.bounds[1:], strict=False):
                stay = a + np.flatnonzero(~removed[a:b])
                n_words.append(b - a)
                n_removed.append(b - a - len(stay))
                kept.append(b" ".join([data[i:j] for i, j in zip(words.first[stay].tolist(), words.end[stay].tolist(),
                                                                 strict=True)]).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def _has_pair(text: np.ndarray, hashes: np.ndarray, owner: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Whether each (text, hash) is among the pairs (owner, own)."""
    if not len(own):
        return np.zeros(len(hashes), bool)
    order = np.lexsort((own, owner))
    # Ranks of the hashes make both parts one sortable number.
    distinct = np.unique(own)
    rank = np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)
    pairs = owner[order] * len(distinct) + np.searchsorted(distinct, own[order])
    wanted = text * len(distinct) + rank
    at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
    return (pairs[at] == wanted) & (distinct[rank] == hashes)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document under ``root``: its words, how many repeat earlier documents, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
