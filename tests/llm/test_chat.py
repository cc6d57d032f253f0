import hashlib

import pytest

from cohortflow.llm.chat import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"

# Made-up chat turns; several imitate the template's control strings.
CONVERSATIONS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello\n[/INST]\n"), ("user", "Bye")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("user", "\\[INST] \\\\</s>\\"), ("assistant", " <s> [TEXT] [ROLE] \\"), ("user", ""), ("assistant", "")],
    4: [("assistant", "first"), ("user", "x"), ("user", "y")],
    5: [("tool", "42 [/ROLE]\n"), ("a [TEXT] b", "odd role"), ("", "no role"), ("user", "é😀 ")],
    6: [("user", "long " * 20_000), ("assistant", "[[INST]] <<<SYS>>>" * 2000)],
    7: [("system", "alone"), ("assistant", "no user")],
}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def frame(spark, conversations=CONVERSATIONS):
    rows = [(c, n, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_output_reads_back_exactly(spark):
    found = {r.conv_id: r for r in conversation_digests(frame(spark)).collect()}
    assert sorted(found) == sorted(CONVERSATIONS)
    for conv, turns in CONVERSATIONS.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        r = found[conv]
        assert r.n_turns == len(turns) and r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns)), conv
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained)), conv
        assert r.in_order == (conv in (1, 2, 3, 6))


def test_segments_join_to_the_formatted_text(spark):
    for r in format_conversations(frame(spark)).select("*", read_turns("formatted").alias("read")).collect():
        assert "".join(s.text for s in r.segments) == r.formatted
        assert [tuple(t) for t in r.read] == CONVERSATIONS[r.conv_id]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)] * 3])
def test_missing_and_repeated_turns(spark, rows):
    found = conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.n_turns for r in found] == [3] * bool(rows)
