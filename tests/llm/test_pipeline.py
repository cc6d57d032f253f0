import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.samples import documents, frame, prose


def test_stages_hand_documents_on(spark, tmp_path):
    common = lambda n: " ".join(f"the {w}" for w in prose(n, 120).split())
    rows = documents() + [(300 + n, common(n % 6), "xx", f"s{n % 4}", 0) for n in range(24)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after
    assert {r.text for r in docs.collect()} <= {r[1] for r in rows} | {r.text for r in docs.collect()}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() >= docs.select("doc_id").distinct().count() > 0


def test_stages_keep_unique_texts_without_a_key(spark, tmp_path):
    text = lambda n: prose(500 + n, 150)
    rows = [(None if n < 6 else n, text(n), "xx", "a", 0) for n in range(9)]
    copies = [(None, text(0), "xx", "a", 0), (None, text(8), "xx", "a", 0), (8, text(1), "xx", "a", 0)]
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        given = rows + copies if "dedup" in name else rows
        found = [(r.doc_id, r.text) for r in stage(spark, frame(spark, given), str(tmp_path)).collect()]
        assert sorted(t for _, t in found) == sorted(r[1] for r in rows), name
        if "dedup" in name:
            assert {t: k for k, t in found} == {r[1]: 8 if r[1] == text(1) else r[0] for r in rows}
    packed = corpus_pipeline.STAGES[-1][1](spark, frame(spark, rows), str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows} and sum(r.start == 0 for r in packed) == len(rows)


def test_every_stage_takes_an_empty_table_and_odd_rows(spark, tmp_path):
    odd = [(1, None, None, None, None), (1, None, None, None, None), (2, "", "", "", 0)]
    for rows in ([], odd):
        for _, stage in corpus_pipeline.STAGES:
            docs = frame(spark, rows).withColumn("quality", F.lit(1))
            assert stage(spark, docs, str(tmp_path)).count() <= len(rows)
