"""The similarity join against brute force over all pairs of small made-up documents."""
import random
from itertools import combinations

import numpy as np
import pytest

from riskflow.llm import set_join
from riskflow.llm.set_join import range_counts, range_keys, similar_groups, size_bands
from tests.llm.rows import SCHEMA, edited, odd_rows, rows, sentence


def expected_groups(table, percent=90):
    """(doc_id, set size, smallest doc_id reached) per row; rows are grouped by their texts."""
    sets = []
    for i, t, *_ in table:
        w = [x for x in (t or "").translate(str.maketrans({c: " " for c in "\t\n\v\f\r"})).lower().split(" ") if x]
        sets.append({tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(table)))
    for a, b in combinations(range(len(table)), 2):
        linked = sets[a] and None not in (table[a][0], table[b][0]) \
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        if linked and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(table[i][0] for i in range(len(table)) if group[i] == g) for g in set(group)
             if all(table[i][0] is not None for i in range(len(table)) if group[i] == g)}
    return sorted(((table[i][0], len(sets[i]), least.get(group[i])) for i in range(len(table))), key=repr)


def variants(seed):
    rng = random.Random(seed)
    texts = []
    for length in (4, 12, 13, 22, 40, 90, 160):
        words = sentence(rng, length)
        for edits in (0, 0, 1, 1, 1, 2, 3, 4):
            texts.append(" ".join(edited(rng, words, edits)))
            texts.append(" ".join(words[:-edits] if edits else words))
    return rows(texts + ["A b C", "a B c", "a b"])


@pytest.mark.parametrize("percent", [90, 80])
def test_groups_equal_brute_force(spark, percent):
    table = variants(3) + odd_rows() + [(3, "another text of this id", "en", "s", 1, "x", "y", "z")]
    found = sorted((tuple(r) for r in similar_groups(spark.createDataFrame(table, SCHEMA), percent).collect()), key=repr)
    assert found == expected_groups(table, percent)


def test_groups_with_widespread_ranges_equal_brute_force(spark, monkeypatch):
    """Tiny blocks make most lists too long, so that documents meet with one shingle left out."""
    monkeypatch.setattr(set_join, "BLOCK_SETS", 2)
    table = variants(8)
    found = sorted((tuple(r) for r in similar_groups(spark.createDataFrame(table, SCHEMA)).collect()), key=repr)
    assert found == expected_groups(table)


def test_similar_sets_share_a_range():
    rng = np.random.default_rng(2)
    for n in (10, 19, 20, 57, 300):
        for _ in range(200):
            a = np.unique(rng.integers(0, 2 ** 63, n).astype(np.uint64))
            more = rng.integers(0, 2 ** 63, rng.integers(0, n // 9 + 1)).astype(np.uint64)
            b = np.unique(np.concatenate((rng.permutation(a)[:n - rng.integers(0, n // 10 + 1)], more)))
            both = len(np.intersect1d(a, b))
            if 100 * both >= 90 * (len(a) + len(b) - both):
                keys = [set(np.concatenate(range_keys(s, 90)).tolist()) for s in (a, b)]
                assert keys[0] & keys[1]


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(4)
    for _ in range(50):
        left, right = rng.integers(0, 12, 20), rng.integers(0, 12, 15)
        near = (rng.random((20, 15)) < 0.05) & (left[:, None] != right[None, :])
        a, b = set_join._connecting(near, left, right)
        assert near[a, b].all() and len(a) < 12

        def groups(rows, columns):
            group = list(range(12))
            for x, y in zip(left[rows], right[columns], strict=True):
                group = [group[x] if g == group[y] else g for g in group]
            return {frozenset(i for i in range(12) if group[i] == g) for g in group}

        assert groups(a, b) == groups(*np.nonzero(near))


def test_partners_lie_in_neighbouring_bands():
    starts = size_bands(90)
    for size in range(1, 5000):
        band = np.searchsorted(starts, [size, 100 * size // 90], "right")
        assert band[1] - band[0] <= 1
    assert (np.diff(range_counts(90)) >= 0).all()


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
