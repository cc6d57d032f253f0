import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cohortflow.llm.prefix_trie import build_trie, digest_ends

SCHEMA = "conv_id long, turn long, role string, text string"


def conversations():
    """Made-up chat turns: many common beginnings, copies, ties, repeated turns and one long conversation."""
    draw = random.Random(4)
    rows = []
    for conv in range(120):
        for turn in range(draw.randrange(7)):
            rows.append((conv, turn, draw.choice(["user", "user", None]), draw.choice(["a b", "a b", "c", None])))
    rows += [(500, n, "user", f"turn {n % 2}") for n in range(90)] + [(501, n, "user", f"turn {n % 2}") for n in range(70)]
    rows += [(600, None, "user", "first"), (600, 1, "b", "x"), (600, 1, "a", "y"), (600, 1, "a", "y"), (None, 1, "user", "lost")]
    return rows


def brute_force(rows, ids):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in sorted(ids)}
    for conv, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return {
        (convs[0], len(node)): (members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
                                [c for c in convs if whole[c] == node])
        for node, convs in members.items()
    }


@pytest.mark.parametrize("part_nodes", [50_000, 4])
def test_nodes_match_brute_force(spark, part_nodes):
    rows = conversations()
    ids = [(n,) for n in [*range(120), 500, 501, 600, 700]]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    nodes, ends = build_trie(turns, spark.createDataFrame(ids, "conv_id long"), part_nodes)
    want = brute_force(rows, [n for n, in ids])
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = nodes.collect()
    assert {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in found} == {node: v[:-1] for node, v in want.items()}
    assert len(found) == len(want)
    digest = lambda convs: hashlib.sha256(",".join(map(str, convs)).encode()).hexdigest()
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in digest_ends(ends).collect()} == {n: digest(v[-1]) for n, v in want.items() if v[-1]}


def test_no_conversations(spark):
    nodes, ends = build_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and digest_ends(ends).count() == 0
