from collections import defaultdict

import numpy as np
import pytest

from cohortflow.llm.cuckoo import CuckooFilter
from cohortflow.llm.line_dedup import LineIndex
from tests.llm.samples import documents

SCHEMA = "doc_id long, text string, first string, id long, dropped int, n_lines string"


def corpus():
    """Made-up documents that share lines, some only up to case and white space."""
    rows = [(d[0], d[1]) for d in documents() if len(d[1] or "") < 50_000]
    rows += [(200 + n, f"All rights reserved\nown line number {n}\n\tALL RIGHTS reserved \r\nshort\n{n % 3} of three lines") for n in range(30)]
    rows += [(300, "ÀLL rights reserved"), (301, "àll rights reserved"), (302, "same line twice\nsame line twice"), (None, "own line number 3\nno id here")]
    return rows


def without_repeated(rows):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    order = lambda doc_id: (doc_id is None, doc_id)
    first, holders = {}, defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for line, ids in holders.items():
        first[line] = min(ids, key=order)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == doc_id]
        out[doc_id] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "a", 1, 2, "old") for i, t in rows], SCHEMA).repartition(3)


def kept(index, documents):
    found = index.drop_repeated(documents)
    assert found.columns == ["doc_id", "text", "first", "id", "dropped", "n_lines", "n_dropped"]
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}


@pytest.fixture()
def index(spark, tmp_path):
    return lambda: LineIndex(spark, f"{tmp_path}/lines", shards=3, buckets=8)


def test_documents_come_and_go(spark, index):
    rows = corpus()
    early, late = rows[::2], rows[1::2]
    index().add(frame(spark, early))
    assert kept(index(), frame(spark, early)) == without_repeated(early)
    index().add(frame(spark, late))  # a new object goes on with what was published
    assert kept(index(), frame(spark, rows)) == without_repeated(rows)
    index().remove(frame(spark, early).select("doc_id"))
    assert kept(index(), frame(spark, late)) == without_repeated(late)
    index().add(frame(spark, early))
    assert kept(index(), frame(spark, rows)) == without_repeated(rows)
    index().remove(frame(spark, rows).select("doc_id"))
    assert index().store.read("shared").count() == 0
    assert all(len(CuckooFilter(8, bytes(r["filter"]))) == 0 for r in index().filters().collect())


def test_no_rows_and_repeated_rows(spark, index):
    index().add(frame(spark, []))
    assert kept(index(), frame(spark, [])) == {}
    row = (5, "a line that is repeated\nand one more")
    index().add(frame(spark, [row] * 3))
    assert index().drop_repeated(frame(spark, [row] * 3)).filter("n_dropped = 0").count() == 3


def test_filter_never_misses_a_key():
    draw = np.random.default_rng(7)
    keys = draw.integers(-(2**63), 2**63 - 1, 5000)
    cuckoo = CuckooFilter(64)
    for part in np.split(keys, [1, 100, 3000]):
        cuckoo.add(part)
    cuckoo.add(np.full(40, keys[0]))  # more copies than two buckets hold
    cuckoo.remove(np.full(40, keys[0]))
    assert len(cuckoo) == 5000 and cuckoo.holds(keys).all()
    cuckoo.remove(keys[:2500])
    again = CuckooFilter(64, cuckoo.to_bytes())
    assert again.holds(keys[2500:]).all() and len(again) == 2500
    assert again.holds(draw.integers(-(2**63), 2**63 - 1, 5000)).mean() < 0.02
