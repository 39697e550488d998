"""Test span deduplication against a brute-force search over all sentence spans."""

from collections import Counter
from random import Random

from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    document,
    documents,
    make_documents,
    generate_text,
    split_words,
)
from wardstone.llm.span_dedup import SpanRule, remove_repeated_spans


def run_span_dedup(spark, rows, rule=SpanRule()):
    result = remove_repeated_spans(documents(spark, rows), rule).collect()
    return [row.text for row in sorted(result, key=lambda row: row.doc_id)]


def brute_force_dedup(corpus, rule):
    seen = set()
    for sentences in corpus:
        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(split_words("".join(sentences[start:stop])))
                meets_minimums = (
                    stop - start >= rule.sentences and len(span) >= rule.min_words
                )
                if (meets_minimums or len(span) >= rule.long_words) and span in seen:
                    removed_indices.update(range(start, stop))
                seen.add(span)
        yield "".join(
            text for i, text in enumerate(sentences) if i not in removed_indices
        )


def test_dedup_matches_brute_force(spark):
    rng = Random(0)
    sentence_pool = [f"w{size} " * size + f"end{size}." for size in range(14)]
    corpus = [
        [
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(i % 14)
        ]
        for i in range(120)
    ]
    expected = list(brute_force_dedup(corpus, SpanRule()))
    assert (
        20
        < sum(text != "".join(sentences) for text, sentences in zip(expected, corpus))
        < 100
    )
    assert run_span_dedup(spark, make_documents(*map("".join, corpus))) == expected


def test_keeps_first_occurrence_and_short_duplicates(spark):
    passage = "The tide came in. Boats rose with it. Nobody was there to see. "
    texts = [
        f"Ünë. {passage}",
        f"Before. {passage.upper()}After.",
        passage,
        "The tide came in.",
    ]
    assert run_span_dedup(spark, make_documents(*texts)) == [
        texts[0],
        "Before. After.",
        "",
        texts[3],
    ]


def test_detects_fifty_word_duplicate_without_punctuation(spark):
    def generate_words(seed, size):
        return generate_text(seed, size).replace(".", "")

    texts = [
        f"{generate_words(f'before {i}', 30)} {generate_words(i % 100, 50)} {generate_words(f'after {i}', 30)}"
        for i in range(200)
    ]
    deduplicated = run_span_dedup(spark, make_documents(*texts))
    assert deduplicated[:100] == texts[:100]
    assert all(55 <= len(split_words(text)) <= 90 for text in deduplicated[100:])


def test_deduplicates_skewed_corpus(spark):
    texts = [generate_text(i if i % 3 else 0, 40) for i in range(600)]
    expected = [text if i % 3 or not i else "" for i, text in enumerate(texts)]
    assert run_span_dedup(spark, make_documents(*texts)) == expected


def test_preserves_edge_case_rows_and_input_columns(spark):
    tied_rows = [document(7, generate_text("tie", 30), source) for source in ("a", "b")]
    docs_df = documents(spark, EDGE_CASE_ROWS + tied_rows)
    result_df = remove_repeated_spans(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed_chars"]
    rows = result_df.collect()
    expected = [
        (row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS + tied_rows[:1]
    ] + [(7, "")]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert sum(row.n_removed_chars for row in rows) == len(tied_rows[0]["text"])
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def test_empty_table_and_blank_texts_are_unchanged(spark):
    assert run_span_dedup(spark, []) == []
    assert run_span_dedup(spark, make_documents(None, "", " ")) == [None, "", " "]
