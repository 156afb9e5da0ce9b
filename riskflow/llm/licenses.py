"""Licence notices in documents, also with small edits.

A notice of n characters may differ in ``n // 12`` edits. Cut into one more piece than that, at least
one piece stands unchanged in any such text (the pigeonhole principle), so an automaton that looks for
all pieces of all notices at once finds every place worth checking. The ``regex`` library's
bounded-error matching then decides on a small stretch around the piece and reports the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.words import NOT_ALPHANUMERIC, Words, split
from riskflow.sources.tables import read_table

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices that may differ by some edits, and their labels.
NOTICES = {
    "licensed under the apache license, version 2.0": "apache-2.0",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "this work is dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
CHARACTERS_PER_EDIT = 12


def allowed_edits(notice: str) -> int:
    return len(notice) // CHARACTERS_PER_EDIT


def seeds(notice: str) -> list[tuple[int, str]]:
    """Pieces of a notice, with their places, one of which any text within the allowed edits contains."""
    pieces = allowed_edits(notice) + 1
    cuts = [len(notice) * i // pieces for i in range(pieces + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@cache
def _automaton() -> ahocorasick.Automaton:
    places: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        for at, piece in seeds(notice):
            places.setdefault(piece, []).append((notice, at))
    automaton = ahocorasick.Automaton()
    for piece, where in places.items():
        automaton.add_word(piece, (len(piece), where))
    automaton.make_automaton()
    return automaton


@cache
def _pattern(notice: str) -> regex.Pattern:
    return regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={allowed_edits(notice)}}}")


def find_notices(text: str) -> list[tuple[int, int, str, int]]:
    """Spans (start, end, label, edits) of notices in a lower-cased text, in order; the same notice does not overlap itself."""
    stretches: dict[str, list[list[int]]] = {}
    for last, (length, where) in _automaton().iter(text):
        for notice, at in where:
            edits = allowed_edits(notice)
            begin = last + 1 - length - at
            low, high = max(0, begin - edits), begin + len(notice) + edits
            known = stretches.setdefault(notice, [])
            if known and low <= known[-1][1]:
                known[-1][1] = max(high, known[-1][1])
                known[-1][0] = min(low, known[-1][0])
            else:
                known.append([low, high])
    found = []
    for notice, parts in stretches.items():
        edits, reach = allowed_edits(notice), 4 * len(notice)
        while parts:
            low, high = parts.pop()
            high = min(high, len(text))
            if high - low < len(notice) - edits:
                continue
            # The best match comes first, and others may stand on either side of it. A long stretch is searched
            # piece by piece, each long enough to show what its last match becomes with the text that follows.
            near = min(high, low + reach)
            while (match := _pattern(notice).search(text, low, near)) and near < min(high, match.end() + edits):
                near = min(high, match.end() + edits)
            if match:
                found.append((match.start(), match.end(), NOTICES[notice], sum(match.fuzzy_counts)))
                parts += [low, match.start()], [match.end(), high]
            elif near < high:
                parts.append([near - len(notice) - edits, high])
    return sorted(found)


def _phrase_places(words: Words) -> Iterator[tuple[str, np.ndarray]]:
    """Label of each phrase and the words at which it starts."""
    text = words.text_of_word()
    for phrase, label in PHRASES.items():
        _, wanted = next(split(pa.array([phrase]), NOT_ALPHANUMERIC))
        n = len(wanted.hashes)
        last = len(text) - n + 1
        if last > 0:
            hit = text[:last] == text[n - 1:]
            for i, h in enumerate(wanted.hashes):
                hit = hit & (words.hashes[i:last + i] == h)
            yield label, np.flatnonzero(hit)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document; A-Z are lower-cased, words are runs of letters and digits.

    Returns ``doc_id``, ``n_words``, ``phrases`` (``label`` and ``word``, the phrase's first word, counted
    from 0) and ``notices`` (``start`` and ``end`` in characters, ``label``, ``edits``). Null and
    empty texts have neither. Only ``doc_id`` and ``text`` are read; repeated rows are scanned each.
    """
    schema = ("doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
              "notices array<struct<start: long, end: long, label: string, edits: int>>")
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


_PHRASE_TYPE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_NOTICE_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("edits", pa.int32())]))
_LOWER = {c: c + 32 for c in range(65, 91)}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words: list[int] = []
        phrases: list[list] = [[] for _ in range(batch.num_rows)]
        for at, words in split(batch["text"], NOT_ALPHANUMERIC, lower=True):
            n_words += np.diff(words.bounds).tolist()
            text = words.text_of_word()
            for label, places in _phrase_places(words):
                for place in places.tolist():
                    row = text[place]
                    phrases[at + row].append({"label": label, "word": place - int(words.bounds[row])})
        notices = [[dict(zip(("start", "end", "label", "edits"), x, strict=True)) for x in find_notices(_lowered(t.as_py()))]
                   for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(phrases, _PHRASE_TYPE), pa.array(notices, _NOTICE_TYPE)],
            ["doc_id", "n_words", "phrases", "notices"])


def _lowered(text: str | None) -> str:
    if not text:
        return ""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence summary of every document under ``root``; ``score`` is 1 for an exact phrase, less with edits, 0 without any."""
    found = scan_licenses(read_table(spark, root, "documents"))
    words, base = F.col("phrases.word"), F.array_distinct("phrases.label")
    certainty = F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / (n["end"] - n["start"])))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), _joined(base).alias("base_labels"),
        _joined(F.array_union(base, F.array_distinct("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(certainty, F.lit(0.0)))).alias("score"))
