"""Shards, mixes and vector search against their defining properties and brute force."""
import random
from collections import Counter, defaultdict

import numpy as np

from riskflow.llm.mixing import mix_sources, source_targets, take_mix
from riskflow.llm.sharding import shard_documents
from riskflow.llm.vector_search import encode, estimate, nearest
from tests.llm.rows import SCHEMA, odd_rows, rows, sentence


def many(rng, n=600):
    texts = ["one text that a third of all rows share"] * (n // 3) + [" ".join(sentence(rng, rng.randint(1, 60))) for _ in range(n)]
    return [(i, t, "en", "big" if i % 3 else f"s{i % 7}", 0, "x", "y", "z") for i, (_, t, *_) in enumerate(rows(texts))]


def test_shards_are_even_and_slots_gapless(spark):
    table = many(random.Random(2))
    for partitions in ("3", "40"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found = shard_documents(spark.createDataFrame(table, SCHEMA), 8).collect()
        spark.conf.set("spark.sql.shuffle.partitions", before)
        size, slots = Counter(), defaultdict(list)
        for r in found:
            size[r.shard] += len(r.text) + 8
            slots[r.shard].append(r.slot)
        assert len(found) == len(table) and set(size) == set(range(8))
        assert max(size.values()) - min(size.values()) <= 2 * max(len(r[1]) + 8 for r in table)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_are_placed(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    assert shard_documents(docs, 4).count() == len(odd_rows())
    assert mix_sources(docs).count() == len(odd_rows())
    empty = docs.limit(0)
    assert shard_documents(empty).count() == mix_sources(empty).count() == take_mix(empty).count() == 0


def test_targets_share_what_capped_sources_leave(spark):
    # Budget 1.5 * 160 = 240 at weights 5, 2, 1, 5: a is capped at 20, then b at 60, and the null source at 40.
    sizes = spark.createDataFrame([("a", 10), ("b", 30), ("c", 100), (None, 20)], "source string, size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found == {"a": 20.0, "b": 60.0, "c": 120.0, None: 40.0}


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame(many(random.Random(3)), SCHEMA)
    found = mix_sources(docs).collect()
    taken, target = Counter(), {}
    for r in found:
        assert r.copies in (0, 1, 2) and r.size == len(r.text.split())
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 121 for s in target)
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.copies for r in found}
    assert take_mix(docs).columns == docs.columns and take_mix(docs).count() == sum(again.values())


def test_the_mix_keeps_columns_and_holds_shares_throughout(spark):
    table = many(random.Random(20)) + odd_rows()
    docs = spark.createDataFrame(table, SCHEMA).withColumnRenamed("n_chars", "target")
    copies = Counter()
    for r in mix_sources(docs).collect():
        copies[r.doc_id, r.text] += r.copies
    mixed = take_mix(docs).collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == +copies
    assert {tuple(r) for r in mixed} <= set(table)  # size, copies and target are those of the documents
    taken = [Counter(), Counter()]
    words = [(r.source, len((r.text or "").split())) for r in mixed if r.doc_id != 904]
    for i, (source, n) in enumerate(words):
        taken[i >= len(words) // 2][source] += n
    share = [half["big"] / half.total() for half in taken]
    assert abs(share[0] - share[1]) < 0.1


def test_estimates_stay_within_their_bound():
    rng = np.random.default_rng(4)
    vectors, queries = rng.standard_normal((800, 48)), rng.standard_normal((30, 48))
    guess, bound = estimate(*encode(vectors), queries)
    assert np.mean(np.abs(guess - queries @ vectors.T) <= bound) > 0.99


def test_search_finds_the_nearest_and_skips_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.standard_normal(24).tolist()) for i in range(500)]
    vectors += [(500 + i, vectors[3][1]) for i in range(40)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [None] + [1.0] * 23), (1004, [float("nan")] * 24),
           (1005, [float("inf")] * 24), (None, [1.0] * 24), (1006, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    ids, matrix, hits = np.arange(540), np.array([v for _, v in vectors]), 0
    for q in range(0, 540, 20):
        scores = (matrix * matrix[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((ids, -scores))[:10].tolist()) & set(found[q]))
    assert set(found) == set(range(0, 540, 20)) and all(len(v) == 10 for v in found.values())
    assert hits >= 0.9 * 10 * 27
