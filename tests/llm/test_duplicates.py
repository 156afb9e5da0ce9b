"""Near copies and repeated passages against brute force over sets of words."""
import random
from itertools import combinations

import pytest

from riskflow.llm.components import connected_components
from riskflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from riskflow.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages
from tests.llm.rows import SCHEMA, edited, odd_rows, rows, sentence


@pytest.fixture(scope="module")
def table():
    rng = random.Random(1)
    base, texts = [sentence(rng, 120) for _ in range(6)], []
    for words in base:
        texts += [" ".join(edited(rng, words, k)) for k in (0, 0, 1, 1, 2, 3, 4, 6, 9)]
    passage = sentence(rng, 60)
    texts += [" ".join(sentence(rng, 40) + passage + sentence(rng, 40)).replace(" ", "\n", 3) for _ in range(8)]
    texts += ["A b C", "a B c", " ".join(passage[:49]), " ".join(passage[:50])]
    return rows(texts) + odd_rows()


def groups_of(table):
    low = {i: (t or "").lower().split() for i, t, *_ in table if i is not None}
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for i, w in low.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    return sets, group


def test_near_duplicates_equal_brute_force(spark, table):
    sets, group = groups_of(table)
    found = near_duplicates(spark.createDataFrame(table, SCHEMA)).collect()
    assert len(found) == len(table)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_one_document_of_each_group_stays(spark, table):
    _, group = groups_of(table)
    docs = spark.createDataFrame(table, SCHEMA)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_a_unique_text_stays_beside_a_copy_with_its_id(spark):
    rng = random.Random(15)
    copied, unique = (" ".join(sentence(rng, 60)) for _ in range(2))
    docs = spark.createDataFrame([(1, copied), (2, copied + " end"), (2, unique)], "doc_id long, text string")
    assert {tuple(r) for r in drop_near_duplicates(docs).collect()} == {(1, copied), (2, unique)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_equal_brute_force(spark, table):
    first = {}
    for i, t, *_ in table:
        w = (t or "").split()
        for j in range(len(w) - 49):
            if i is not None:
                first[tuple(w[j:j + 50])] = min(i, first.get(tuple(w[j:j + 50]), i))
    expected = []
    for i, t, *_ in table:
        w, gone = (t or "").split(), set()
        for j in range(len(w) - 49):
            if i is not None and first[tuple(w[j:j + 50])] < i:
                gone.update(range(j, j + 50))
        expected.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    found = [tuple(r[c] for c in ("doc_id", "n_words", "n_removed", "kept"))
             for r in remove_repeated_passages(spark.createDataFrame(table, SCHEMA)).collect()]
    assert sum(r[2] for r in expected) > 1000
    assert sorted(found, key=repr) == sorted(expected, key=repr)
