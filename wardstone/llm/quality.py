"""Rule-based document quality filtering, using only native Spark expressions.

The text is scanned once to build a table of metrics and failure bits. A policy is a bitmask over
the failure bits, so applying a new version, comparing policies or running rule ablations reads only
the metrics table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_and,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from wardstone.llm.columns import index_range, let, make_struct, words
from wardstone.llm.frames import nest_with_key, unnest_row

# Failure condition per rule. A rule's index is its bit in stored metrics, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "insults": "n_insults >= 2 AND 200 * n_insults >= n_words",
}

# Common English insults. A single occurrence, or a few in a long text, doesn't fail any rule.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron"
    " pathetic scum scumbag slut stupid trash whore worthless"
).split()

REPEAT_WINDOW = 3


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(rule_bitmask(self.rules))


BASE_POLICY = Policy(1, ("too_few_words", "repeated_words"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "duplicate_lines",
        "word_length",
        "capitals",
        "few_letters",
    ),
)
CURRENT_POLICY = Policy(3, (*PROSE_POLICY.rules, "insults"))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics and ``failure_bits`` for every row, including duplicates.

    - ``n_words``: word count. ``word_chars``: total code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_capitals``, ``n_non_letters``: uppercase and non-letter characters in words.
    - ``n_insults``: words in ``INSULTS``.

    Null or empty text has 0 for every metric and fails only ``too_few_words``.
    """
    return _evaluate_rules(docs).drop("row")


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``rejected_by`` (the violated rules) to the metrics."""
    return metrics.withColumns(
        {
            "kept": policy.violations() == 0,
            "policy_version": lit(policy.version),
            "rejected_by": array_join(_decode_rule_names(policy.violations()), ","),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that satisfy the policy, unchanged, in a single pass with no shuffle."""
    return unnest_row(_evaluate_rules(docs).filter(policy.violations() == 0))


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute the effect of toggling each ``rule`` on its own. Empty input yields no rows.

    ``documents_failing`` counts the documents that fail the rule. ``documents_decided`` and
    ``words_decided`` cover those whose outcome depends on it alone: they would be restored by
    removing a rule that is ``in_policy``, or rejected by adding one that isn't. ``always_with``
    lists the other rules that every failing document also fails.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(make_struct(rule=lit(name), bit=lit(rule_bitmask([name]))) for name in RULES)
    )
    other_rules_mask = bitwise_not("bit")
    fails_rule = expr("failure_bits & bit != 0")
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(other_rules_mask) == 0
    )
    shared_failures = bit_and(
        when(fails_rule, col("failure_bits").bitwiseAND(other_rules_mask))
    )
    return (
        failure_counts.select("*", inline(rules))
        .groupBy("rule", col("rule").isin(*policy.rules).alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("long") * col("documents")).alias(
                "documents_failing"
            ),
            F.sum(is_sole_failure.cast("long") * col("documents")).alias(
                "documents_decided"
            ),
            F.sum(is_sole_failure.cast("long") * col("words")).alias("words_decided"),
            _decode_rule_names(shared_failures).alias("always_with"),
        )
    )


def compare_policies(metrics: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count ``documents`` and ``words``, grouped by ``kept_before`` and ``kept_after``."""
    return metrics.groupBy(
        (before.violations() == 0).alias("kept_before"),
        (after.violations() == 0).alias("kept_after"),
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))


def _decode_rule_names(bitmask: Column) -> Column:
    return array_compact(
        array(
            *(
                when(bitmask.bitwiseAND(rule_bitmask([name])) != 0, name)
                for name in RULES
            )
        )
    )


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    # Emit the metrics from a generator so predicate pushdown doesn't copy them into filters.
    metrics = transform(array(words(col("text"))), _text_metrics)
    bitmask_sql = " + ".join(
        f"if({condition}, {rule_bitmask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    rows = nest_with_key(docs).select("row", "doc_id", inline(metrics))
    return rows.withColumn("failure_bits", expr(bitmask_sql))


def _text_metrics(tokens: Column) -> Column:
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    metrics = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": size(lines),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        "n_insults": count_matches(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(INSULTS)})s?(?!\p{{L}})"
        ),
    }
    return make_struct(**{name: value.cast("long") for name, value in metrics.items()})


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Sorting truncated hashes cheaply prunes most n-grams. The remaining candidates are sorted by
    their text, so the count is exact.
    """

    def find_candidate_starts(hashes: Column) -> Column:
        def pack_hash_and_start(start: Column) -> Column:
            ngram_hash = xxhash64(
                *(get(hashes, start + offset) for offset in range(REPEAT_WINDOW))
            )
            return shiftleft(ngram_hash, 32).bitwiseOR(start)

        entries = transform(
            index_range(size(hashes) - REPEAT_WINDOW + 1), pack_hash_and_start
        )
        duplicates = _filter_duplicate_entries(
            entries, lambda entry: shiftright(entry, 32)
        )
        return transform(
            duplicates, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int")
        )

    def format_ngram_entry(start: Column) -> Column:
        ngram = (get(tokens, start + offset) for offset in range(REPEAT_WINDOW))
        return concat_ws(" ", *ngram, start.cast("string"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    candidates = transform(
        let(transform(tokens, lambda word: F.hash(word)), find_candidate_starts),
        format_ngram_entry,
    )
    repeated = _filter_duplicate_entries(
        candidates, lambda entry: substring_index(entry, " ", REPEAT_WINDOW)
    )
    starts = transform(
        repeated, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return let(sort_array(starts), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries with a duplicate key. ``key_fn`` must return the entry's leading sort key."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def filter_by_adjacent_keys(keys: Column) -> Column:
            def is_duplicate(_: Column, i: Column) -> Column:
                key = get(keys, i)
                return (key == get(keys, i - 1)) | (key == get(keys, i + 1))

            return F.filter(sorted_entries, is_duplicate)

        return let(transform(sorted_entries, key_fn), filter_by_adjacent_keys)

    return let(sort_array(entries), find_duplicates)
