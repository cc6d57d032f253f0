from collections import Counter

import pytest

from cohortflow.llm.quality import SYMBOLS, apply_quality_rules
from tests.llm.samples import WORD, documents, frame, prose


def brute_force(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in SYMBOLS for c in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_statistics_match_brute_force(spark):
    extra = ["a a a a a", "x y z x y z x y", "l1 a\nl1 a\n\n \nl1 a\nb", "# * $ %%% & | <a>\r\n<a>", "\x1c\x85 a"]
    rows = documents() + [(1000 + i, t, None, None, 0) for i, t in enumerate(extra)]
    for r in apply_quality_rules(frame(spark, rows)).collect():
        q, want = r.quality, brute_force(r.text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want, r.text and r.text[:80]
        assert q.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert q.kept == (not q.base_failed and not q.failed_rules)


@pytest.mark.parametrize(
    ("text", "rule"),
    [
        (" ".join(f"the {w}" for w in prose(1, 90).split()), None),
        (" | ".join(f"{w} the" for w in prose(2, 90).split()), "symbols"),
        (" ".join(f"the {w}" + "x" * 30 for w in prose(3, 90).split()), "word_length"),
        ("the " + "\n".join(f"of {w}" for w in prose(4, 90).split()).upper(), "capitals"),
        (" ".join(w for w in prose(5, 90).split() if w != "la"), "stop_words"),
    ],
)
def test_each_rule_catches_its_kind_of_junk(spark, text, rule):
    found = apply_quality_rules(frame(spark, [(1, text, None, None, 0)])).first().quality
    assert found.failed_rules == ([rule] if rule else []) and found.kept == (rule is None)


def test_no_rows(spark):
    assert apply_quality_rules(frame(spark, [])).count() == 0
