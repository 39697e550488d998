"""Labelled training examples: synthetic PII and hard negatives surrounded by words from the corpus.

All values are randomly generated. They train the model on formats and context keywords. Labelled
spans from the corpus itself, with the same schema, are more informative and can supplement or
replace them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from wardstone.llm.frames import sanitize_text
from wardstone.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from wardstone.llm.pii.patterns import KINDS, iban_remainder, luhn_sum

PROSE_SAMPLES = 200
PROSE_CHARS = 400

# Template placeholders: # is a digit, N a digit from 2 to 9, x a hex digit, * a letter or digit,
# B a number from 0 to 255, and W a word.
PII_TEMPLATES = {
    "email": [
        "W.##@W.example",
        "W@mail#.W.example",
        "W [at] W [dot] example",
        "W(at)W.example",
        "W at W dot example",
        "W @ W.example",
        "éW.W@W.example",
    ],
    "ip": [
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "xxxx:xxx:xxxx:x:xx:xxxx:xxx:xxxx",
        "2001:db8::xxxx:xx",
    ],
    "card": [
        "################",
        "################",
        "N### #### #### ####",
        "N###-####-####-####",
        "N###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "+1 (###) ###-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N## ######",
        "0N ## ## ## ##",
        "0N# #### ####",
        "+N# N# ########",
        "+N##########",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE00##################",
        "ES00####################",
        "AT00################",
    ],
    "secret": [
        "*" * 24,
        "*" * 40,
        "sk_" + "*" * 32,
        "x" * 32,
        "x" * 40,
        "x" * 64,
        "W##!*",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    "20##-0N-1#",
    "1#.0N.20##",
    "20##-1#-2# 1#:3#:0#",
    "N.#.##",
    "N.#.####.###",
    "N##.###.N##.9##",
    "N ### ### ###",
    "N# ### ###",
    "N.########",
    "N#####.##",
    "19##-20##",
    "N######",
    "N########",
    "1#########",
    "1############",
    "N# N# N## N N# N## N#",
    "19## 19## 20## 20## 20##",
    "978-#-###-#####-#",
    "0#:3#:1#",
    "W-W-W-W-20##",
    "W/W/20##/W_W",
    "W_W_W_v#_W",
    "#####-####",
]
# These formats are potential PII unless preceded by a non-PII keyword.
AMBIGUOUS_TEMPLATES = [
    "################",
    "N##-N##-####",
    "###-##-####",
    "x" * 40,
    "x" * 64,
    "*" * 24,
]

_ALPHABETS = {
    "#": string.digits,
    "N": string.digits[2:],
    "x": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"
_SPAN_LIST = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` short documents with ``doc_id``, ``text`` and ground-truth ``spans``.

    Filler words come from ``PROSE_SAMPLES`` documents, sampled by hash.
    """
    sample = docs.select(sanitize_text().substr(1, PROSE_CHARS).alias("prose"))
    sample = sample.orderBy(xxhash64(lit(seed), "prose"), "prose").limit(PROSE_SAMPLES)
    vocabulary = [
        word for (text,) in sample.collect() for word in text.split() if word.isalpha()
    ]
    vocabulary = [
        word for word in vocabulary if len(word) <= 20
    ] + "the of and to with from".split()

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            examples = [
                _generate_example(Random(f"{seed}/{doc_id}"), vocabulary)
                for doc_id in batch["id"].to_pylist()
            ]
            texts, spans = zip(*examples)
            yield pa.record_batch(
                {
                    "doc_id": batch["id"],
                    "text": list(texts),
                    "spans": pa.array(spans, _SPAN_LIST),
                }
            )

    return docs.sparkSession.range(n_examples, numPartitions=4).mapInArrow(
        generate_partition, _SCHEMA
    )


def _generate_example(rng: Random, vocabulary: list[str]) -> tuple[str, list[dict]]:
    def sample_word() -> str:
        return rng.choice(vocabulary)

    def sample_keyword(keywords: str) -> str:
        return rng.choice(keywords.split()) + rng.choice(
            [" ", ": ", " is ", " no. ", ' = "']
        )

    text = "".join(
        sample_word() + rng.choice("    \n") for _ in range(rng.randrange(6))
    )
    # Occasionally place two values side by side, as in a table or a signature.
    kinds = rng.choices(KINDS, k=rng.choice([0, 0, 0, 1, 1, 1, 2]))
    spans = []
    for kind in kinds:
        template = rng.choice(PII_TEMPLATES[kind])
        value = _apply_check_digits(
            kind, _fill_template(template, rng, sample_word), rng
        )
        text += " " if spans else ""
        needs_keyword = kind == "secret" and template[0] in "xW"
        if needs_keyword or rng.random() < 0.3:
            text += (
                "password: "
                if template[0] == "W" and needs_keyword
                else sample_keyword(CONTEXT_KEYWORDS[kind])
            )
        spans.append({"kind": kind, "start": len(text), "end": len(text) + len(value)})
        text += value
    if not kinds:
        is_ambiguous = rng.random() < 0.4
        text += (
            sample_keyword(NON_PII_KEYWORDS)
            if is_ambiguous or rng.random() < 0.3
            else ""
        )
        text += _fill_template(
            rng.choice(
                AMBIGUOUS_TEMPLATES if is_ambiguous else HARD_NEGATIVE_TEMPLATES
            ),
            rng,
            sample_word,
        )
    return (
        text + rng.choice([" ", " ", "\n", '" ']) + f"{sample_word()} {sample_word()}",
        spans,
    )


def _fill_template(template: str, rng: Random, sample_word: Callable[[], str]) -> str:
    def fill_placeholder(char: str) -> str:
        if char in _ALPHABETS:
            return rng.choice(_ALPHABETS[char])
        if char == "B":
            return str(rng.randrange(256))
        return sample_word() if char == "W" else char

    return "".join(map(fill_placeholder, template))


def _apply_check_digits(kind: str, value: str, rng: Random) -> str:
    """Set valid check digits on all IBANs and half of the cards, as a mistyped card is still PII."""
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        return rng.choice(["", " "]).join(
            value[i : i + 4] for i in range(0, len(value), 4)
        )
    if kind == "card" and rng.random() < 0.5:
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + str(-luhn_sum(digits + "0") % 10)
    return value
