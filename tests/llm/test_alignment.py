import os
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortflow.llm.alignment import SECOND, align_documents, count_pairs, score_links
from cohortflow.llm.tokens import load_byte_bpe, load_piece_bpe
from tests.llm.samples import documents, frame


def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups(text, first, second):
    """Tokens of both between the bytes at which both end, one token at a time."""
    a, b = ([int(i) for i in t] for t in (first.encode(" " + text), second.encode(text)))
    spelled = [b"".join(side.vocabulary[i] for i in ids) for side, ids in ((first, a), (second, b))]
    if spelled != [(" " + text).encode()] * 2:
        return []
    found, left, right, sizes = [], [], [], [0, 0]
    while a or b:
        side = 0 if a and sizes[0] <= sizes[1] else 1
        token = (a, b)[side].pop(0)
        (left, right)[side].append(token)
        sizes[side] += len((first, second)[side].vocabulary[token])
        if sizes[0] == sizes[1]:
            found.append((left, right))
            left, right = [], []
    return found


# Made-up texts: special tokens as plain text, characters that one tokenizer changes, and one token group without a cut.
ODD = ["<|endoftext|> <s> </s>", "a ▁ b", "\0 nul", "a" * 5001, "  two  spaces  ", "\r\n\t", "<0x41>", "don't 12345 x"]


@pytest.fixture(scope="module")
def rows():
    return [d for d in documents() if len(d[1] or "") < 50_000] + [(900 + n, t, None, None, 0) for n, t in enumerate(ODD)] + [(None, "no id", None, None, 0)]


@pytest.mark.parametrize("common_pairs", [1 << 18, 5])
def test_links_match_brute_force(spark, rows, common_pairs):
    tokenizers = load_byte_bpe(vocabularies()[0]), load_piece_bpe(vocabularies()[1])
    want = {d[0]: groups(d[1], *tokenizers) if d[1] else [] for d in rows}
    links = {k: Counter((x, y) for a, b in g for x in a for y in b) for k, g in want.items()}
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))

    aligned = align_documents(frame(spark, rows), *vocabularies(), with_groups=True)
    pairs = count_pairs(aligned)
    assert {divmod(r.pair, SECOND): r.n_docs for r in pairs.collect()} == counts
    found = aligned.join(score_links(aligned, pairs, common_pairs), "row", "left").collect()
    assert len(found) == len(rows)
    for r in found:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in want[r.doc_id])
        assert r.groups == text and r.groups_sha256 == (sha256(text.encode()).hexdigest() if text else "")
        assert [r.n_a, r.n_b, r.n_groups] == [sum(len(g[0]) for g in want[r.doc_id]), sum(len(g[1]) for g in want[r.doc_id]), len(want[r.doc_id])]
        own = links[r.doc_id]
        sums = [sum(own.values()), sum(n for p, n in own.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in own.items())]
        assert [r.n_links or 0, r.n_best or 0, r.count_sum or 0] == sums


def test_no_rows_and_repeated_rows(spark, rows):
    aligned = align_documents(frame(spark, []), *vocabularies())
    assert score_links(aligned, count_pairs(aligned)).count() == 0
    aligned = align_documents(frame(spark, [rows[1]] * 3), *vocabularies())
    assert aligned.count() == 3 and count_pairs(aligned).filter(F.col("n_docs") != 3).count() == 0
