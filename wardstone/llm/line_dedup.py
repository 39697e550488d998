"""Near-duplicate line removal based on the Jaccard similarity of word sets.

This is an exact set-similarity join. The tokens of each distinct line are sorted rarest first,
prefix, length and position filters generate candidate pairs, and each candidate's Jaccard
similarity is then verified.

In a large corpus even a line's rarest word appears in many other lines, so the join key is a pair
of adjacent prefix tokens. This causes no false negatives: a token present in only one of two lines
can separate at most one pair of their common tokens, so one of the first few such pairs is adjacent
in both. Lines with many candidates, such as near copies and templates, skip pair generation in
``pair_join`` and are handled by ``set_join.find_near_duplicate_sets``.

Every step runs as native Spark expressions. ``line_prefixes`` provides an Arrow implementation of
the steps that process every word.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardstone.llm import line_prefixes, pair_join
from wardstone.llm.columns import (
    split_on_whitespace,
    int_array_literal,
    has_word,
    words,
)
from wardstone.llm.frames import KEY, nest_with_key, materialize, unnest_row
from wardstone.llm.set_join import (
    JaccardThreshold,
    verify_candidate_pairs,
    find_near_duplicate_sets,
)
from wardstone.operators.joins import lookup

# Number of hash slots for word counts. Bounds the size of the lookup table sent to every task.
RARITY_SLOTS = 1 << 17


def remove_similar_lines(
    docs: DataFrame, similarity: float = 0.8, *, crowd: int = 64, native: bool = True
) -> DataFrame:
    """Remove lines whose word set has Jaccard similarity >= ``similarity`` with an earlier line.

    Lines are split on line feeds and ordered by document, then by position. The earlier line may be
    in the same document and may itself be removed. Words are compared exactly, and blank lines are
    always kept. ``similarity`` must be above 0.5. ``crowd`` is the maximum number of lines joined
    pairwise on one token pair, and ``native=False`` uses Arrow batches; neither affects the result.

    Returns every row, with ``text`` cleaned and ``n_removed_lines`` added. Texts with no removed
    lines, including nulls, are unchanged. Exact duplicate rows count as one document.
    """
    if not 0.5 < similarity <= 1:
        raise ValueError("The similarity must be above 0.5 and at most 1.")
    threshold = JaccardThreshold(Fraction(similarity).limit_denominator(10_000))
    documents = nest_with_key(docs)
    lines = documents.selectExpr(
        *KEY, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    lines = lines.filter(has_word(col("line")))

    distinct_lines = (
        lines.groupBy(xxhash64("line"), "line")
        .agg(F.min(struct(*KEY, "line_no")).alias("place"))
        .select("place.*", "line")
    )
    if native:
        prefixes = _with_prefixes(
            distinct_lines, _rarity_bands(_count_words_by_slot(documents)), threshold
        )
    else:
        bands = _rarity_bands(
            line_prefixes.count_words_by_slot(documents, RARITY_SLOTS)
        )
        prefixes = line_prefixes.with_prefixes(distinct_lines, bands, threshold.value)
    indexed_lines = materialize(
        prefixes.withColumn("line_id", monotonically_increasing_id())
    )
    hot_threshold = pair_join.hot_pair_threshold(
        pair_join.count_entries(indexed_lines, threshold), crowd
    )
    if native:
        hot_entries, cold_entries = pair_join.split_hot(
            _explode_prefix_pairs(indexed_lines, threshold), hot_threshold
        )
    else:
        hot_entries, cold_entries = line_prefixes.split_hot_pairs(
            indexed_lines, hot_threshold
        )
    matchable_entries = pair_join.filter_matchable_entries(
        cold_entries, threshold, crowd
    )
    candidate_pairs = materialize(
        pair_join.find_candidate_pairs(
            matchable_entries.filter("NOT crowded"), threshold
        )
    )
    candidate_lines = (
        matchable_entries.filter("crowded")
        .select("line_id", "crowded")
        .union(hot_entries.selectExpr("line_id", "true"))
        .union(candidate_pairs.selectExpr("explode(array(a, b))", "false"))
        .groupBy("line_id")
        .agg(bool_or("crowded").alias("crowded"))
    )
    token_sets = materialize(
        _lookup_line_text(indexed_lines.join(candidate_lines, "line_id"), documents)
    )
    token_sets = token_sets.withColumn("tokens", array_distinct(words(col("line"))))
    near_duplicates = verify_candidate_pairs(
        candidate_pairs, token_sets, threshold
    ).union(find_near_duplicate_sets(token_sets.filter("crowded"), threshold))

    retained_lines = indexed_lines.join(near_duplicates, "line_id", "left_anti")
    retained_by_doc = materialize(
        retained_lines.groupBy(*KEY).agg(collect_list("line_no").alias("kept"))
    )
    return _rebuild_documents(
        lookup(documents.select(*KEY, "row"), retained_by_doc, KEY)
    )


def _count_words_by_slot(documents: DataFrame) -> DataFrame:
    exploded_words = documents.select(
        explode(split_on_whitespace(col("text"))).alias("word")
    )
    slot = xxhash64("word").bitwiseAND(RARITY_SLOTS - 1).alias("slot")
    return exploded_words.filter("octet_length(word) > 0").groupBy(slot).count()


def _rarity_bands(counts: DataFrame) -> list[int]:
    """Return each slot's frequency band: 0 for rare words, plus one per fourfold increase in count.

    Token order does not affect the result, so slot collisions are harmless. Putting all the rarest
    words in one band keeps two merely uncommon words from being paired everywhere.
    """
    counts = materialize(counts)
    mean_count = (counts.agg(F.sum("count")).first()[0] or 1) / RARITY_SLOTS
    band = floor(log(4.0, col("count") / (2 * mean_count))) + 1
    band_by_slot = dict(counts.select("slot", band).filter(band > 0).collect())
    return [band_by_slot.get(slot, 0) for slot in range(RARITY_SLOTS)]


def _with_prefixes(
    lines: DataFrame, bands: Sequence[int], threshold: JaccardThreshold
) -> DataFrame:
    """Return each line's document key, line number, token count (``size``), bitmap and ``prefix``.

    A token packs a word's 4-bit band with 28 bits of its hash. Words are deduplicated on the full
    hash, so two words that collide in those bits remain two tokens and only add candidate pairs.

    Spark interprets a lambda and its input array, and generates code for the rest. The lambdas here
    are therefore minimal, and read columns that are referenced twice so Spark won't inline them.
    """
    band_by_slot = int_array_literal(band - 8 for band in bands)

    def encode_token(word_hash: Column) -> Column:
        # Spark sorts an array much faster when its elements are non-nullable.
        band = coalesce(band_by_slot[word_hash.bitwiseAND(RARITY_SLOTS - 1)], lit(0))
        return shiftleft(band, 28).bitwiseOR(shiftrightunsigned(word_hash, 36))

    word_hashes = transform(
        split_on_whitespace(col("line")), lambda word: xxhash64(word)
    )
    distinct_hashes = array_remove(array_distinct(word_hashes), xxhash64(lit("")))
    tokens = sort_array(transform("hashes", encode_token)).cast("array<int>")
    # Only the low six bits of the shift amount are used.
    bitmap_exprs = (
        f"""aggregate(tokens, 0L, (bits, token) ->
            if((token & 64) = {64 * parity}, bits ^ (1L << token), bits)) AS {name}"""
        for parity, name in enumerate(pair_join.BITMAP_COLUMNS)
    )
    prefix_expr = f"slice(tokens, 1, {pair_join.prefix_length_sql('size', threshold)} + 1) AS prefix"
    return (
        lines.select(*KEY, "line_no", distinct_hashes.alias("hashes"))
        .select(*KEY, "line_no", size("hashes").alias("size"), tokens.alias("tokens"))
        .selectExpr(*KEY, "line_no", "size", *bitmap_exprs, prefix_expr)
    )


def _explode_prefix_pairs(
    indexed_lines: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return one row per ``pair`` of adjacent tokens in each line's prefix."""
    # A five-byte key sorts in fewer passes than an eight-byte one. Collisions only add candidates.
    pair_expr = "xxhash64(token, get(prefix, position + 1)) >>> 24 AS pair"
    return (
        indexed_lines.selectExpr("*", "posexplode(prefix) AS (position, token)")
        .filter(f"position < {pair_join.prefix_length_sql('size', threshold)}")
        .selectExpr(pair_expr, "line_id", "size", "position", *pair_join.BITMAP_COLUMNS)
    )


def _lookup_line_text(line_refs: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the text of each referenced line. Lines from duplicate rows are returned once."""
    refs_by_doc = line_refs.groupBy(*KEY).agg(
        expr("collect_list((line_no, line_id, crowded)) AS asked")
    )
    location = struct(*KEY, "line_no").alias("place")
    return (
        lookup(documents.select(*KEY, "text"), refs_by_doc, KEY, "inner")
        .selectExpr(*KEY, "asked", r"explode(array(split(text, '\n'))) AS lines")
        .selectExpr(*KEY, "lines", "inline(asked)")
        .select("line_id", "crowded", location, expr("lines[line_no] AS line"))
        .distinct()
    )


def _rebuild_documents(documents: DataFrame) -> DataFrame:
    """Rebuild each document's text from its ``kept`` lines and its blank lines."""
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(~has_word(line), i))
    )
    with_indices = documents.selectExpr(
        "*", r"split(row.text, '\n') AS lines"
    ).withColumn("chosen", sort_array(concat(coalesce("kept", array()), blank_indices)))
    return unnest_row(
        with_indices,
        text=expr(r"array_join(transform(chosen, at -> lines[at]), '\n')"),
        n_removed_lines=expr(
            "bigint(coalesce(array_size(lines) - array_size(chosen), 0))"
        ),
    )
