"""Benchmark items in training documents, also with other numbers, names and units.

Documents and items are reduced to templates: numbers, names (capitalised words inside a sentence) and
units after a number become typed placeholders, everything else is lower-cased. Runs of eight words are joined by
hash, both of the template and of the words as they are: exact copies are found even where nearly every word
is a placeholder. A bitmap of the items' runs keeps all other runs of the documents out of the join.
Matches in one alignment of document and item are then put together, and with those of alignments nearby, because a word put in
or left out moves the rest. A copy counts if it covers enough of the item, and if the slots agree: one
name or number of the item stands for one of the document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.stages import store
from riskflow.llm.words import NOT_ALPHANUMERIC, Words, mix, split, windows
from riskflow.sources.tables import read_table

RUN = 8
#: Runs with more placeholders than this say little: as templates they count only where a document has the whole item.
MOST_SLOTS = 4
#: Runs with fewer words besides placeholders match by their words only.
LEAST_SAID = 2
#: Part of an item's words that a document must have.
COVERED = 0.5
#: Items with fewer words are common phrases: documents with them are reported, but not dropped.
LEAST_ITEM_WORDS = 5
#: Size of the bitmap of runs, 16 MB. More runs only let more of the documents' other runs into the join.
FILTER_BITS = 1 << 27

#: Units of measurement, money and time.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "ft", "yard", "yards", "mile", "miles", "mg", "g", "kg",
         "gram", "grams", "ton", "tons", "pound", "pounds", "lb", "lbs", "ounce", "ounces", "ml", "l", "liter", "liters",
         "litre", "litres", "gallon", "gallons", "s", "sec", "second", "seconds", "min", "minute", "minutes", "h", "hour",
         "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "meter", "meters", "metre", "metres",
         "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degrees", "mph", "kmh", "w", "kw", "v", "hz")

_NUMBER, _NAME, _UNIT = mix(np.arange(1, 4, dtype=np.uint64))
_UNIT_HASHES = np.sort(next(split(pa.array([" ".join(UNITS)]), NOT_ALPHANUMERIC))[1].hashes)
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:\n"))
_ITEM_RUNS = ("text_id long, item_words int, length int, run long, item_place int, first int, last int, "
              "item_slots array<long>, vague boolean")
_DOCUMENT_RUNS = "doc_id long, run long, place int, slots array<long>"
_HITS = "doc_id long, text_id long, covered double, reworded boolean"


class Template(NamedTuple):
    """A block of texts as templates. Template word i stands for ``begin[i]:end[i]`` of the original words;
    ``value`` identifies those, and ``is_slot`` tells placeholders."""
    words: Words
    begin: np.ndarray
    end: np.ndarray
    value: np.ndarray
    is_slot: np.ndarray


def _template(words: Words) -> Template:
    data, first, end = words.data, words.first, words.end
    text = words.text_of_word()
    starts_text = np.ones(len(first), bool)
    starts_text[1:] = text[1:] != text[:-1]
    previous = np.concatenate(([0], end[:-1])) if len(end) else end
    lead = data[first]
    number = (lead >= 48) & (lead <= 57)
    # 1,000.5 is one number, and Mary Ann is one name.
    after_number = np.zeros(len(first), bool)
    after_number[1:] = number[:-1]
    after_number &= ~starts_text
    between = data[np.maximum(first - 1, 0)]
    glued = number & after_number & (first - previous == 1) & np.isin(between, list(b".,"))
    sentence_ends = np.concatenate(([0], np.cumsum(_SENTENCE_END[data])))
    opens = starts_text | (sentence_ends[first] > sentence_ends[previous])
    second = data[np.minimum(first + 1, len(data) - 1)] if len(data) else lead
    capital = ((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = after_number & np.isin(words.hashes, _UNIT_HASHES)
    name = capital & ~opens & ~unit
    after_name = np.zeros(len(first), bool)
    after_name[1:] = name[:-1]
    glued |= name & after_name & (first - previous == 1) & np.isin(between, list(b" -"))
    hashes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words.hashes)))
    stay = ~glued
    begin = np.flatnonzero(stay)
    bounds = np.concatenate(([0], np.cumsum(stay)))[words.bounds]
    value = words.hashes
    if len(begin):
        nth = np.arange(len(first)) - begin[np.cumsum(stay) - 1]
        value = np.add.reduceat(mix(words.hashes + nth.astype(np.uint64)), begin)
    return Template(Words(data, words.offsets, bounds, first[stay], end[stay], hashes[stay]), begin,
                    np.append(begin[1:], len(first)), value, (number | unit | name)[stay])


def _slots(template: Template, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """What the placeholders that lie within each ``first:last`` of the original words stand for."""
    begin, end, value = (x[template.is_slot] for x in (template.begin, template.end, template.value))
    low = np.searchsorted(begin, first)
    size = np.maximum(np.searchsorted(end, last, "right") - low, 0)
    offsets = np.concatenate(([0], np.cumsum(size)))
    at = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], size)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(value[at].view(np.int64)))


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of each item, as they are and as templates; an item with fewer words than a run is one run."""
    for batch in batches:
        ids = batch["text_id"].to_numpy(zero_copy_only=False)
        for at, words in split(batch["text"], NOT_ALPHANUMERIC, lower=True):
            template = _template(words)
            literals = np.concatenate(([0], np.cumsum(~template.is_slot)))
            for side in (words, template.words):
                count = np.diff(side.bounds)
                for length in range(1, RUN + 1):
                    start, hashes = windows(side, length)
                    text = side.text_of_word()[start]
                    keep = count[text] >= RUN if length == RUN else count[text] == length
                    first, last, vague = start, start + length, np.zeros(len(start), bool)
                    if side is template.words:
                        first, last = template.begin[start], template.end[start + length - 1]
                        said = literals[start + length] - literals[start]
                        vague = said < np.minimum(RUN - MOST_SLOTS, (last - first) / 2)
                        keep &= (said < length) & (~vague | ((length == RUN) & (said >= LEAST_SAID)))
                    first, last, hashes, text, vague = first[keep], last[keep], hashes[keep], text[keep], vague[keep]
                    place = np.searchsorted(template.begin, first, "right") - 1 - template.words.bounds[text]
                    opening = words.bounds[text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at + text], pa.int64()), pa.array(np.diff(words.bounds)[text], pa.int32()),
                         pa.array(np.full(len(text), length), pa.int32()), pa.array(hashes.view(np.int64)),
                         pa.array(place, pa.int32()), pa.array(first - opening, pa.int32()),
                         pa.array(last - opening, pa.int32()), _slots(template, first, last), pa.array(vague)],
                        ["text_id", "item_words", "length", "run", "item_place", "first", "last", "item_slots", "vague"])


def _run_filter(runs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every run: what has no bit there is none of ``runs``."""
    found = (runs.groupBy(F.expr(f"shiftright(run & {FILTER_BITS - 1}L, 6)").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(run & 63 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _document_runs(docs: DataFrame, bitmap: np.ndarray, lengths: list[int]) -> DataFrame:
    """Runs of documents that may be items' runs; ``slots`` is null for runs of the words as they are."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for at, words in split(batch["text"], NOT_ALPHANUMERIC, lower=True):
                template = _template(words)
                slots = np.concatenate(([0], np.cumsum(template.is_slot)))
                for side in (words, template.words):
                    for length in lengths:
                        start, hashes = windows(side, length)
                        low = hashes & np.uint64(FILTER_BITS - 1)
                        keep = (bitmap[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1
                        if side is template.words:
                            keep &= slots[start + length] > slots[start]
                        start, hashes = start[keep], hashes[keep]
                        if not len(start):
                            continue
                        text = np.searchsorted(side.bounds, start, "right") - 1
                        if side is template.words:
                            place, stands_for = start, _slots(template, template.begin[start], template.end[start + length - 1])
                        else:
                            place = np.searchsorted(template.begin, start, "right") - 1
                            stands_for = pa.nulls(len(start), pa.list_(pa.int64()))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[at + text], pa.int64()), pa.array(hashes.view(np.int64)),
                             pa.array(place - template.words.bounds[text], pa.int32()), stands_for],
                            ["doc_id", "run", "place", "slots"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(find, _DOCUMENT_RUNS)


def _agree(pairs: set[tuple[int, int]]) -> bool:
    return len({item for item, _ in pairs}) == len(pairs)


def _alignments(hits: list[dict]) -> dict[int, tuple[set[int], set[tuple[int, int]]]]:
    """Per shift between document and item, the words found and what the item's slots stand for."""
    parts: dict[int, tuple[set[int], set[tuple[int, int]]]] = {}
    # Words found as they are need no template, whose name or number may run on into the text around the item.
    for hit in sorted(hits, key=lambda h: h["slots"] is not None):
        words, pairs = parts.setdefault(hit["shift"], (set(), set()))
        span = range(hit["first"], hit["last"])
        if hit["slots"] is None or not words.issuperset(span):
            words.update(span)
            pairs.update(zip(hit["item_slots"], hit["item_slots"] if hit["slots"] is None else hit["slots"], strict=True))
    return parts


def copies(item_words: int, hits: list[dict]) -> Iterator[tuple[float, bool]]:
    """Part of the item covered, and whether it is reworded, for each copy that the hits of one document and item make up."""
    if any(hit["vague"] for hit in hits):
        for words, pairs in _alignments(hits).values():
            # Within a sentence of the document, the item's first word may pass for a name.
            if words.issuperset(range(1, item_words)) and _agree(pairs):
                yield len(words) / item_words, any(item != other for item, other in pairs)
    parts = _alignments([hit for hit in hits if not hit["vague"]])
    parts = {shift: part for shift, part in parts.items() if _agree(part[1])}
    for shift, (words, pairs) in parts.items():
        # Words put in or left out move the rest of the item, by up to half its length.
        for away in range(1, item_words // 2 + 1):
            for more_words, more_pairs in (parts[s] for s in (shift - away, shift + away) if s in parts):
                if not more_words <= words and _agree(pairs | more_pairs):
                    words, pairs = words | more_words, pairs | more_pairs
        if len(words) >= COVERED * item_words:
            yield len(words) / item_words, any(item != other for item, other in pairs)


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["doc_id"], r["text_id"], *copy) for r in batch.to_pylist() for copy in copies(r["item_words"], r["hits"])]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["doc_id", "text_id", "covered", "reworded"])


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``) that they contain.

    Returns ``doc_id``, ``item_id``, ``covered`` (part of the item's words found in one copy) and
    ``reworded`` (whether numbers, names or units differ), one row per pair. Null or empty texts and rows without id
    match nothing. Items of fewer than eight words match where all their words stand, so an item of one word matches every
    document with that word. An edit that leaves no eight words in a row of an item hides it. Documents that share an id
    count together; an item whose id has several texts matches by any of them.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", F.xxhash64("text").alias("text_id"), "text")
    asked = store(items.select("text_id", "text").dropDuplicates(["text_id"]).mapInArrow(_item_runs, _ITEM_RUNS), "item-runs")
    lengths = sorted(r.length for r in asked.select("length").distinct().collect())
    hits = _document_runs(docs, _run_filter(asked), lengths).join(asked, "run")
    hit = F.struct((F.col("place") - F.col("item_place")).alias("shift"), "first", "last", "item_slots", "slots", "vague")
    found = (hits.groupBy("doc_id", "text_id").agg(F.first("item_words").alias("item_words"), F.collect_set(hit).alias("hits"),
                                                   F.sum(F.col("last") - F.col("first")).alias("most"))
             .where(F.col("most") >= COVERED * F.col("item_words")).drop("most").mapInArrow(_copies, _HITS))
    return (found.join(items.select("item_id", "text_id").distinct(), "text_id")
            .groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.min("reworded").alias("reworded")))


def drop_contaminated(docs: DataFrame, items: DataFrame, least_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """Documents without benchmark items of at least ``least_words`` words, with all their columns.

    Rows that share a doc_id go or stay together; rows without one stay.
    """
    long_enough = items.where(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+")) >= least_words)
    found = contaminated_documents(docs, long_enough).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents under ``root`` that contain items of its ``benchmark``."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
