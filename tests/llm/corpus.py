"""Small synthetic corpora for tests."""

import re
from random import Random

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = (
    "row doc_order doc_hash line lines kept cuts left size count copy start end words shard epoch"
    " block fingerprint features probability kind n_words failure_bits length offset a.b"
).split()


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a single line of sentences with 4 to 14 random words each."""
    rng, words = Random(seed), []
    while len(words) < n_words:
        sentence = [
            _make_word(rng.randrange(vocabulary)) for _ in range(rng.randint(4, 14))
        ]
        words += [*sentence[:-1], sentence[-1] + "."]
    return " ".join(words[:n_words])


def _make_word(word_id):
    return "".join("aeioubdklé"[int(digit)] for digit in f"{word_id:04d}")


def document(doc_id, text, source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(*texts):
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


EDGE_CASE_ROWS = [
    document(1000, None),
    document(1001, ""),
    document(1002, " \t\r\n\x0b\x0c\n", source=None),
    document(1003, "one"),
    document(1004, "Two parts  Élan\r\n😀 \x00 end\n\n"),
    document(1005, generate_text("long", 30_000)),
    document(1006, "x" * 50_000),
    document(1007, generate_text("repeated row", 60), source="books"),
    document(1007, generate_text("repeated row", 60), source="books"),
    document(1008, generate_text("same id", 70), source=None),
    document(1008, generate_text("other text", 80), source="books"),
    document(None, generate_text("no id", 90)),
    document(-(2**63), generate_text("least id", 55)),
    dict.fromkeys(("doc_id", "text", "lang", "source", "n_chars")),
]


def documents(spark, rows, *, with_collisions=True):
    """Build a documents DataFrame, by default adding a map column and ``COLLIDING_COLUMNS``."""
    docs = make_df(spark, rows, SCHEMA)
    extra_cols = [f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS] + [
        "map('a', 1) AS tags"
    ]
    return docs.selectExpr("*", *extra_cols) if with_collisions else docs
