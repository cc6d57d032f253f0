from collections import defaultdict

from pyspark.sql import functions as F

from cohortflow.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.samples import documents, frame

def size():
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def test_every_row_has_one_slot_in_even_shards(spark, tmp_path):
    docs = frame(spark).withColumn("shard", F.lit("replaced"))
    write_shards(shuffle_into_shards(docs, "doc_id", size(), 7, bucket_bytes=20_000), str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert {(r.doc_id, r.text) for r in rows} == {(d[0], d[1]) for d in documents()} and len(rows) == len(documents())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_order_depends_on_the_seed_alone(spark):
    order = lambda seed, parts: [
        (r.shard, r.slot, r.doc_id)
        for r in shuffle_into_shards(frame(spark).repartition(parts), "doc_id", size(), 2, seed).orderBy("shard", "slot").collect()
    ]
    assert order(1, 2) == order(1, 5) != order(2, 2)
    assert [r[2] for r in order(1, 2)] != sorted(r[2] for r in order(1, 2))


def test_repeated_and_missing_rows(spark):
    rows = [documents()[0]] * 4 + [(None, None, None, None, None)]
    out = shuffle_into_shards(frame(spark, rows), "doc_id", size(), 8).collect()
    assert len(out) == 5 and {r.slot for r in out} == {0} and len({r.shard for r in out}) == 5
    assert shuffle_into_shards(frame(spark, []), "doc_id", size(), 8).count() == 0
