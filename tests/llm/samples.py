"""Small made-up documents for the corpus operators, odd ones included."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words, vocabulary=400):
    """Made-up prose: random syllables, a line break now and then."""
    draw = random.Random(seed)
    word = lambda n: "".join(random.Random(n).choices(["ka", "lo", "mi", "ne", "ru", "té", "so", "vi"], k=1 + n % 4))
    return "".join(word(draw.randrange(vocabulary)) + draw.choice([" "] * 12 + ["\n", "\t", ", "]) for _ in range(words))


def documents():
    texts = [prose(n, 20 + 37 * n % 300) for n in range(60)]
    texts += [texts[3]] * 5 + [texts[7]] * 2
    texts += [None, "", " \n\t ", "x", "one two", "a b c", "a b c a b c", " no-break space", "😀 emoji 😀", "123 456"]
    texts += [prose(99, 20_000)]
    sources = ["b", "a", None, "ä", "hot", "hot", "hot", "hot"]
    return [(n, t, "xx", sources[n % len(sources)], None if t is None else len(t)) for n, t in enumerate(texts)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)
