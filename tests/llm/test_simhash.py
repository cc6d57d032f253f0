import random

import numpy as np
import xxhash

from cohortflow.llm.components import connected_components
from cohortflow.llm.simhash import group_near_copies, large_group, link_fingerprints, text_fingerprint, without_near_copies
from tests.llm.samples import WORD, documents, frame, prose


def components(values, linked):
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            least = min(label[j] for j in range(len(values)) if linked(values[i], values[j]))
            if least < label[i]:
                label[i], changed = least, True
    return label


def brute_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_rows():
    rows = [d for d in documents() if len(d[1] or "") < 5000]
    text = prose(77, 800).split()
    for n in range(12):  # copies with a word or two changed
        rows.append((200 + n, " ".join(text[: 10 * n] + ["CHANGED"] + text[10 * n + 1 :]), None, None, 0))
    return rows


def test_groups_match_brute_force(spark):
    rows = near_rows()
    prints = [brute_fingerprint(r[1]) for r in rows]
    assert prints == [text_fingerprint(r[1]) for r in rows]
    label = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    want = {r[0]: (f"{p:016x}", rows[c][0]) for r, p, c in zip(rows, prints, label)}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_copies(frame(spark, rows)).collect()}
    assert found == want
    assert {r.doc_id for r in without_near_copies(frame(spark, rows)).collect()} == {c for _, c in want.values()}


def test_links_connect_clusters_of_all_sizes(spark):
    draw = random.Random(8)
    values = {0, 1, 3, 7, 15}
    for size in (2, 3, 60, 64, 65, 200):
        center = draw.getrandbits(64)
        while size:
            center ^= 1 << draw.randrange(64)
            size -= center not in values
            values.add(center)
    values = sorted(values)
    signed = np.array(values, "uint64").view("int64").tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    for radius in (1, 2, 3):
        near = lambda a, b: (a ^ b).bit_count() <= radius
        want = components(values, near)
        assert large_group(np.array(values, "uint64"), radius).tolist() == want
        for tile in (4096, 16):
            found = connected_components(link_fingerprints(nodes, radius, tile)).collect()
            got = list(range(len(values)))
            for r in found:
                got[r.node] = r.component
            assert got == want


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(n, 0) for n in range(1, 300)}


def test_no_rows_and_repeated_rows(spark):
    assert group_near_copies(frame(spark, [])).count() == 0
    assert without_near_copies(frame(spark, [documents()[2]] * 3)).count() == 1
