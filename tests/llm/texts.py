"""Small made-up documents with the odd rows that real tables hold."""

import random
import tracemalloc

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("n", "r", "s", "lo", "mi", "ta")]


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows=None):
    """Rows (doc_id, text, lang, source, size), with an extra column whose name clashes."""
    if rows is None:
        base = sentence(1, 120)
        near = base.split(" ")
        near[60] = "CHANGED"
        rows = [
            (1, base, "en", "a", "x"), (2, base, "en", "a", "x"), (3, " ".join(near), "en", "b", "x"),
            (4, base.upper(), "en", "b", "x"), (5, None, None, None, None), (6, "", "en", "a", "x"),
            (7, " \t\n ", "de", "b", "x"), (8, "one two", "de", "b", "x"), (9, "One  TWO", "de", None, "x"),
            (10, sentence(2, 3000), "de", "b", "x"), (11, "é" * 40 + "\n" + sentence(3, 60), "fr", "c", "x"),
            (12, "<|endoftext|> a  b \n\n c", "fr", "c", "x"),
        ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


def empty(spark):
    return documents(spark, [])


def peak_memory(run):
    """Most bytes that Python and numpy hold at once for a call."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
