"""Small document tables made up for the tests, with nulls, empty, long and repeated texts."""
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, copies string"
LETTERS = "abcdefghijklmnop"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(n)]


def rows(texts, source="s") -> list[tuple]:
    """Rows with extra columns whose names clash with those that operators add."""
    return [(i, t, "en", source, len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]


def odd_rows() -> list[tuple]:
    """Null id, null text, null everything, empty and blank texts, one word, a repeated row and a very long text."""
    long = " ".join(sentence(random.Random(5), 30_000))
    return [(None, "no id here", "en", None, None, None, None, None), (900, None, None, None, None, None, None, None),
            (None,) * 8, (901, "", "en", "s", 0, "x", "y", "z"), (902, " \t\n ", "en", "s", 4, "x", "y", "z"),
            (903, "word", "en", "t", 4, "x", "y", "z"), (903, "word", "en", "t", 4, "x", "y", "z"),
            (904, long, "en", "t", len(long), "x", "y", "z")]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = "edit" + str(rng.random())
    return out
