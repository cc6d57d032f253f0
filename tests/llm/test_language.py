import os

from pyspark.sql import functions as F

from cohortflow.llm.language import identify_language, learn_profiles
from tests.llm.samples import frame


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    profiles = learn_profiles(docs.filter(~held_out))
    # ``lang`` is renamed, so that the prediction cannot see it.
    named = identify_language(docs.filter(held_out).withColumnRenamed("lang", "truth"), profiles)
    right = named.select(F.avg((F.col("truth") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1


def test_texts_without_letters(spark):
    rows = [(1, "den und der die", "de", None, 0), (2, "the of and to", "en", None, 0), (3, None, "fr", None, 0), (4, "x", None, None, 0)]
    profiles = learn_profiles(frame(spark, rows))
    assert profiles.languages == ("de", "en")
    asked = [(1, "THE AND", None, None, 0), (2, None, None, None, 0), (3, "", None, None, 0), (4, "12 + 3 😀", None, None, 0), (5, "und", None, None, 0)]
    found = {r.doc_id: r.lang_pred for r in identify_language(frame(spark, asked), profiles).collect()}
    assert found == {1: "en", 2: "und", 3: "und", 4: "und", 5: "de"}
    nothing = learn_profiles(frame(spark, []))
    assert {r.lang_pred for r in identify_language(frame(spark, asked), nothing).collect()} == {"und"}
