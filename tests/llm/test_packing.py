import os
import random
from collections import defaultdict

import pytest

from cohortflow.llm.jobs import bpe_vocabulary
from cohortflow.llm.packing import CONTEXTS, WINDOW, pack_documents, plan_windows
from tests.llm.samples import documents, frame, prose


@pytest.fixture(scope="module")
def packed(spark):
    rows = documents() + [(500, "<|endoftext|> don't\r\n  stop  ", None, None, 0), (501, "a" * 3000, None, None, 0)]
    rows += [(502, "x" + " " * 400_000 + "y <|endoftext|>", None, None, 0)]
    return rows, pack_documents(frame(spark, rows), bpe_vocabulary(), with_ids=True).collect()


def test_ids_are_those_of_the_published_tokenizer(packed):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, pieces = packed
    ids = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(ids[p.doc_id]) and p.length == len(p.ids)
        ids[p.doc_id] += p.ids
    for doc_id, text, *_ in rows:
        assert ids[doc_id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_sequences_are_gapless_and_nearly_full(packed):
    sequences = defaultdict(list)
    for p in packed[1]:
        sequences[p.sequence_id].append(p)
    padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        total = sum(p.length for p in pieces)
        assert total <= WINDOW and {p.context for p in pieces} <= set(CONTEXTS)
        assert total == pieces[0].context or pieces[0].context == WINDOW
        padding += pieces[0].context - total
    assert sorted(sequences) == list(range(len(sequences)))
    assert padding < 2 * WINDOW


def test_plan_places_every_piece_once():
    draw = random.Random(5)
    for _ in range(30):
        counts = {draw.randint(1, WINDOW): draw.choice([1, 2, 50, 10_000]) for _ in range(draw.randint(1, 200))}
        plan = plan_windows(counts)
        placed = defaultdict(int)
        ends = plan["sequence"].drop_duplicates().sort_values().tolist()
        for run in plan.itertuples():
            assert run.first == placed[run.length]
            later = [s for s in ends if s > run.sequence]
            times = later[0] - run.sequence if later else (counts[run.length] - run.first) // run.copies
            placed[run.length] += times * run.copies
        assert placed == counts


def test_steps_are_alike(spark):
    rows = [(n, prose(n, 300), None, None, 0) for n in range(80)]
    tokens = defaultdict(int)
    for p in pack_documents(frame(spark, rows), bpe_vocabulary(), step_tokens=8192).collect():
        tokens[p.step] += p.length
    assert len(tokens) > 4 and max(tokens.values()) - min(tokens.values()) <= 3 * WINDOW


def test_no_rows_and_repeated_rows(spark):
    assert pack_documents(frame(spark, []), bpe_vocabulary()).count() == 0
    rows = pack_documents(frame(spark, [documents()[1]] * 3), bpe_vocabulary()).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
