import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cohortflow.llm import exact_dedup
from cohortflow.llm.exact_dedup import REMAINDER_BITS, build_filter, find_copies, read_filter, without_copies
from tests.llm.samples import documents, frame


@pytest.mark.parametrize("large", [1000, 5, 1])
def test_groups_match_brute_force(spark, monkeypatch, large):
    """Whether all, some or none of the groups count as large."""
    monkeypatch.setattr(exact_dedup, "LARGE_GROUPS", large)
    groups = defaultdict(list)
    for d in documents():
        groups[d[1] or ""].append(d[0])
    want = {
        k: (max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for k in ids
    }
    found = find_copies(frame(spark)).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == want and len(found) == len(want)
    assert {r.doc_id for r in without_copies(frame(spark)).collect()} == {max(ids) for ids in groups.values()}


def test_filters_merge_without_loss():
    draw = np.random.default_rng(3)
    values = np.append(draw.integers(0, 2**64, 500, dtype="uint64"), np.array([0, 2**64 - 1] * 9, "uint64"))
    parts = [build_filter(p, np.ones(len(p), "int64")) for p in np.split(draw.permutation(values), [100, 100, 300])]
    merged = build_filter(np.concatenate([read_filter(0, r, m) for r, m, _ in parts]), np.concatenate([c for *_, c in parts]))
    whole = build_filter(values, np.ones(len(values), "int64"))
    assert all((a == b).all() for a, b in zip(merged, whole))
    assert merged[2].sum() == len(values) and (merged[1] >> REMAINDER_BITS == 0).all()


def test_repeated_rows_leave_one(spark):
    row = documents()[5]
    assert without_copies(frame(spark, [row] * 4)).count() == 1
    assert find_copies(frame(spark, [])).count() == 0 and without_copies(frame(spark, [])).count() == 0
