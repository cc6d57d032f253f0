from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow.llm.mixing import mix_sources, mixed_documents, permuted
from tests.llm.samples import WORD, documents, frame


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight; cut at the limits and share again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, capped = {}, {}
    while True:
        free = [s for s in order if s not in capped]
        rest = sum(sizes.values()) - sum(capped.values())
        targets = capped | {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if targets[s] > most * sizes[s]]
        if not above:
            return targets
        capped |= {s: most * sizes[s] for s in above}


def test_targets_and_shares(spark):
    _, shares = mix_sources(frame(spark), block_words=8)
    rows = {r.doc_id: r for r in shares.collect()}
    source = {d[0]: d[3] for d in documents()}
    words = {d[0]: len(WORD.findall(d[1] or "")) for d in documents()}
    assert {k: r["size"] for k, r in rows.items()} == words
    sizes, taken = defaultdict(int), defaultdict(int)
    for k, r in rows.items():
        sizes[source[k]] += r["size"]
        taken[source[k]] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    targets = shared_out(dict(sizes))
    for k, r in rows.items():
        assert r.source_size == sizes[source[k]]
        assert r.target == pytest.approx(targets[source[k]])
        assert abs(taken[source[k]] - r.target) <= 16


def test_reruns_agree_and_texts_are_cut_at_words(spark):
    docs = frame(spark)
    mix, shares = mix_sources(docs, block_words=8)
    split_otherwise = docs.orderBy(F.desc("text")).coalesce(1)
    again = {(r.doc_id, r.taken) for r in mix_sources(split_otherwise, block_words=8)[1].collect()}
    assert again == {(r.doc_id, r.taken) for r in shares.collect()}
    texts = {d[0]: d[1] for d in documents()}
    taken = defaultdict(int)
    for r in mixed_documents(docs, mix).collect():
        taken[r.doc_id] += len(WORD.findall(r.text))
        assert r.text in texts[r.doc_id], "no stretch has a gap"
    assert dict(taken) == {k: n for k, n in again if n}


def test_equal_rows_are_taken_one_by_one(spark):
    rows = [(1, "w " * 100, None, "a", 200)] * 2
    docs = frame(spark, rows)
    mix, shares = mix_sources(docs, weights=(1,))
    assert [r.taken for r in shares.collect()] == [100, 100]
    assert sum(len(r.text.split()) for r in mixed_documents(docs, mix).collect()) == 200


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation_is_one_to_one(spark, size):
    shuffled = spark.range(size).select(permuted(F.col("id"), F.lit(size).cast("long"), F.lit(5))).collect()
    assert sorted(r[0] for r in shuffled) == list(range(size))
    assert size < 60 or [r[0] for r in shuffled] != list(range(size))


def test_tables_without_words(spark):
    for rows in ([], [(1, None, None, None, None), (1, " ", None, "a", 1)]):
        mix, shares = mix_sources(frame(spark, rows))
        assert mix.count() == 0 and [(r.target, r.taken) for r in shares.collect()] == [(0.0, 0)] * len(rows)
