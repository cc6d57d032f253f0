"""Language identification by rank order of letter n-grams.

A language's profile is its most frequent n-grams in order. A document is
profiled the same way; its distance to a language adds up how far each of its
n-grams is out of place there. The nearest profile wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.sources.workspace import work_dir

PROFILE_SIZE = 300
SAMPLE_DOCUMENTS = 4000  # labelled documents a language is learned from, about
UNKNOWN = "und"

SYMBOL_BITS = 21  # a code point; three of them fit a long


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if a letter, else 0 (a word's edge)."""
    points = np.arange(0x110000, dtype="int64")
    return points * np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, len(points))


def ranked_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three letters, word edges included, most frequent first, with their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.concatenate([[0], _letters()[points], [0]])
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]  # one edge between words
    pairs = (letters[:-1] << SYMBOL_BITS) | letters[1:]
    triples = (pairs[:-1] << SYMBOL_BITS) | letters[2:]
    grams = np.concatenate([letters[letters != 0], pairs, triples[letters[1:-1] != 0]])
    if len(letters) < 3:
        return grams[:0], grams[:0]
    found, counts = np.unique(grams, return_counts=True)
    order = np.lexsort((found, -counts))
    return found[order], counts[order]


@dataclass(frozen=True)
class Profiles:
    """Ranks of the n-grams of every language: one sorted column of n-grams, a row of ranks a language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        grams = ranked_grams(text)[0][:PROFILE_SIZE]
        if not len(grams) or not len(self.languages):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        # An n-gram that the language lacks is out of place by the whole profile.
        apart = np.abs(self.ranks[:, at] - np.arange(len(grams)))
        distance = np.where(known, np.minimum(apart, PROFILE_SIZE), PROFILE_SIZE).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(grams))


def learn_profiles(
    labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE_DOCUMENTS
) -> Profiles:
    """Profiles of all languages in ``labelled``, each from about ``sample`` of its documents.

    The sample is drawn by a hash of the text. Rows without text or language
    are left out. Only the profiles come to the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    # Written out, the shares (one row a language) have a size that Spark knows when
    # it plans the join, so that texts are drawn where they are read.
    path = work_dir(labelled.sparkSession, "language-shares")
    rows.groupBy("language").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share")).write.parquet(path)
    share = labelled.sparkSession.read.parquet(path)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)

    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                grams, counts = map(np.concatenate, zip(*map(ranked_grams, texts)))
                found, at = np.unique(grams, return_inverse=True)
                yield pd.DataFrame({"language": name, "gram": found, "n": np.bincount(at, counts, len(found)).astype("int64")})

    counted = rows.join(share, "language").filter(drawn).select("text", "language").mapInPandas(count, "language string, gram long, n long")
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = (
        counted.groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .filter(F.col("rank") < PROFILE_SIZE)
        .select("language", "gram", "rank")
        .toPandas()
    )
    languages = tuple(sorted(top["language"].unique()))
    grams = np.unique(top["gram"].to_numpy("int64"))
    ranks = np.full((len(languages), len(grams)), 2 * PROFILE_SIZE + 1, "int64")
    ranks[np.searchsorted(languages, top["language"].tolist()) if len(top) else [], np.searchsorted(grams, top["gram"])] = top["rank"]
    return Profiles(languages, grams, ranks)


def identify_language(documents: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1, higher is nearer).

    The prediction rests on the whole text and nothing else. It is ``und`` with
    score 0 for texts that are NULL or have no letter. Input columns of the two
    names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*kept, nearest(F.col(text)).alias("_nearest")).select(*kept, "_nearest.*")
