"""Split a SQL statement into flat query blocks and reassemble it.

A block is the top-level statement or one of its subqueries. Within a block, string literals are
hex-encoded, subqueries are replaced with numbered placeholders, and commas and whitespace inside
other parentheses are escaped. Its clauses and lists can then be matched with regular expressions.
This is not a full parser: it only handles SELECT and FROM lists, and leaves unrecognized syntax
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    contains,
    forall,
    format_string,
    get,
    isnotnull,
    lit,
    named_struct,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from wardstone.functions.sql_text import STRING_OR_COMMENT
from wardstone.functions.text import ColumnOrName, null_if_empty, trim_whitespace

# Control characters that represent an escaped comma, an escaped space and a subquery.
_COMMA, _SPACE, SUBQUERY = "\x01", "\x02", "\x03"


def clause_pattern(keywords: str) -> str:
    """Build a regex matching any of the ``|``-separated keywords outside parentheses."""
    return rf'(?<![\w."{_SPACE}])(?i:{keywords})(?![\w."{_SPACE}])'


OPTIONAL_WHITESPACE = rf"[\s{_SPACE}]*"
SET_OPERATOR = clause_pattern("UNION|INTERSECT|EXCEPT")
CLAUSE_END = (
    rf"(?={clause_pattern('WHERE|GROUP|HAVING|QUALIFY|WINDOW|ORDER|LIMIT')}|;|\z)"
)

# Captures a branch's head (through SELECT), select list, tail, and the FROM list within the tail.
_SELECT = (
    rf"(?s)\A(.*?{clause_pattern('SELECT')}\s*(?:{clause_pattern('DISTINCT|ALL')}\s*)?)"
    rf"(.*?)(\s*(?:{clause_pattern('FROM')}(.*?))?{CLAUSE_END}.*)"
)
# A trailing identifier is an alias if it follows a complete operand rather than an operator.
_OPERAND_END = rf"[\w)'{SUBQUERY}](?<!\b(?:AND|OR|NOT|IS|LIKE|FROM))"
_ALIAS = rf"(?s)\A(.*?{_OPERAND_END})\s++(?:AS\s++)?(?!END\z)(\w++)\z"
_JOIN_WORDS = clause_pattern("ON|USING|INNER|LEFT|RIGHT|FULL|CROSS|NATURAL")
# A FROM list entry: a table or subquery with an optional alias.
_SOURCE = rf"\A\s*([\w.{SUBQUERY}]+)(?:\s+(?:AS\s+)?(?!{_JOIN_WORDS})(\w+))?"
_CTE_CAPTURE = rf"(?:\bWITH(?:\s+RECURSIVE)?|,)\s*(\w+)\s+AS\s+{SUBQUERY}(\d+)"

# The only head and FROM entry forms that parse correctly, and the select items that do not.
_CTE_DEFINITION = rf"\s*\w+\s+AS\s+{SUBQUERY}\d+{SUBQUERY}\s*"
_SUPPORTED_HEAD = (
    rf"\A\s*(?:{SET_OPERATOR}\s*(?:ALL|DISTINCT)?\s*)?(?:WITH{_CTE_DEFINITION}(?:,{_CTE_DEFINITION})*+)?"
    r"SELECT\s*(?:DISTINCT|ALL)?\s*\z"
)
_SUPPORTED_SOURCE = (
    rf"(?s){_SOURCE}\s*(?:{clause_pattern('ON|USING')}(?!.*{clause_pattern('LATERAL|APPLY|PIVOT|UNPIVOT')}).*"
    rf"|(?:(?:{_JOIN_WORDS}|OUTER)\s*)*)\z"
)
_UNSUPPORTED_ITEM = (
    rf"\A\s*(?:TOP\s*[\d(]|ON\s*\()|{clause_pattern('DISTINCT|INTO')}"
    r"|(?:\A|[,.])\s*\*\s*+[^,]|\.\*\)"
)


def subquery_placeholder(block_no: ColumnOrName) -> Column:
    """Build the placeholder that represents a block in its parent block."""
    return concat_ws("", lit(SUBQUERY), block_no, lit(SUBQUERY))


def extract_subquery_placeholders(text: ColumnOrName) -> Column:
    """Extract all subquery placeholders from ``text``."""
    return regexp_extract_all(text, lit(rf"{SUBQUERY}\d+{SUBQUERY}"), 0)


def split_blocks(sql: ColumnOrName) -> Column:
    """Split a statement into blocks in post-order, so that the outermost block comes last."""

    def make_state(open_stack: Column, closed_blocks: Column) -> Column:
        return struct(open_stack.alias("open"), closed_blocks.alias("done"))

    def consume_token(acc: Column, token: Column) -> Column:
        stack, blocks = acc["open"], acc["done"]

        def pop_and_append(level: int, text: Column) -> Column:
            outer_levels = F.slice(stack, level + 2, size(stack))
            return concat(array(concat(stack[level], text)), outer_levels)

        escaped = regexp_replace(translate(stack[0], ",", _COMMA), r"\s", _SPACE)
        placeholder = format_string(" %s ", subquery_placeholder(size(blocks)))
        return (
            when(token == "(", make_state(concat(lit([""]), stack), blocks))
            .when(
                (token != ")") | (size(stack) == 1),
                make_state(pop_and_append(0, token), blocks),
            )
            .when(
                stack[0].rlike(r"(?i)\A\s*(?:SELECT|WITH)\b"),
                make_state(
                    pop_and_append(1, placeholder), concat(blocks, array(stack[0]))
                ),
            )
            .otherwise(
                make_state(pop_and_append(1, format_string("(%s)", escaped)), blocks)
            )
        )

    encoded_sql = _encode_string_literals(sql)
    nested_blocks = aggregate(
        regexp_extract_all(encoded_sql, lit("[()]|[^()]+"), 0),
        make_state(lit([""]), array().cast("array<string>")),
        consume_token,
        lambda acc: concat(acc["done"], array(array_join(reverse(acc["open"]), "("))),
    )
    return when(contains(sql, lit("(")), nested_blocks).when(
        isnotnull(sql), array(encoded_sql)
    )


def assemble_statement(blocks: ColumnOrName) -> Column:
    """Reassemble a SQL statement from its blocks. The original comments are not restored."""
    outermost_index = size(blocks) - 1

    def inline_subquery(text: Column, block_no: Column) -> Column:
        subquery = format_string("(%s)", get(blocks, block_no))
        return replace(text, subquery_placeholder(block_no), subquery)

    inlined_sql = aggregate(
        sequence(outermost_index, lit(0)), get(blocks, outermost_index), inline_subquery
    )
    encoded_sql = trim_whitespace(
        regexp_replace(translate(inlined_sql, _COMMA + _SPACE, ", "), r"\s+", " ")
    )
    segments = transform(
        split(encoded_sql, "'"),
        lambda segment, i: when(i % 2 == 1, unhex(segment).cast("string")).otherwise(
            segment
        ),
    )
    return array_join(segments, "")


def extract_ctes(blocks: ColumnOrName) -> Column:
    """Extract the ``name`` and ``block_no`` of each common table expression in ``blocks``."""

    def parse_cte(text: Column) -> Column:
        name, block_no = (regexp_extract(text, _CTE_CAPTURE, group) for group in (1, 2))
        return named_struct(lit("name"), name, lit("block_no"), block_no.cast("int"))

    matches = regexp_extract_all(array_join(blocks, " "), lit(_CTE_CAPTURE), 0)
    return transform(matches, parse_cte)


def split_branches(block: ColumnOrName) -> Column:
    """Split a block into branches before each set operator."""
    return split(block, f"(?={SET_OPERATOR})")


def parse_select(branch: ColumnOrName) -> dict[str, Column]:
    """Parse a branch into its ``head``, select list ``items``, ``tail`` and ``sources``.

    Each source has a ``name`` and an optional ``alias``. A branch without SELECT has no items.
    """
    head, select_list, tail, from_list = (
        regexp_extract(branch, _SELECT, group) for group in (1, 2, 3, 4)
    )

    def parse_source(text: Column) -> Column:
        name, alias = (
            null_if_empty(regexp_extract(text, _SOURCE, group)) for group in (1, 2)
        )
        return struct(name.alias("name"), alias.alias("alias"))

    return {
        "head": head,
        "items": array_remove(transform(split(select_list, ","), trim_whitespace), ""),
        "tail": tail,
        "sources": transform(
            split(normalize_identifiers(from_list), rf",|{clause_pattern('JOIN')}"),
            parse_source,
        ),
    }


def is_supported(branch: ColumnOrName) -> Column:
    """Check whether a normalized branch uses only syntax that ``parse_select`` supports."""
    head, select_list, from_list = (
        regexp_extract(branch, _SELECT, group) for group in (1, 2, 4)
    )
    sources = split(from_list, rf",|{clause_pattern('JOIN')}")
    sources_supported = (from_list == "") | forall(
        sources, lambda source: source.rlike(_SUPPORTED_SOURCE)
    )
    return (
        head.rlike(_SUPPORTED_HEAD)
        & ~select_list.rlike(_UNSUPPORTED_ITEM)
        & sources_supported
    )


def has_simple_identifiers(sql: ColumnOrName) -> Column:
    """Check whether all identifiers contain only ASCII letters, digits and underscores."""
    stripped_sql = regexp_replace(sql, rf'{STRING_OR_COMMENT}|"[\w.]+"', " ")
    return ~stripped_sql.rlike(r'["`\[$]|[^\x00-\x7F]')


def normalize_identifiers(text: ColumnOrName) -> Column:
    """Uppercase a block fragment and strip double quotes so identifiers match the catalog."""
    return upper(replace(text, lit('"')))


def item_alias(item: ColumnOrName) -> Column:
    """Return the alias of a normalized select item, or null if it has none."""
    return null_if_empty(regexp_extract(item, _ALIAS, 2))


def item_expression(item: ColumnOrName) -> Column:
    """Strip the alias from a normalized select item."""
    return regexp_replace(item, _ALIAS, "$1")


def is_star(item: ColumnOrName) -> Column:
    """Check whether a normalized select item is ``*`` or ``qualifier.*``."""
    return regexp_like(item, lit(r"\A(?:[\w.]+\.\s*)?\*\z"))


def may_refer_to(name: ColumnOrName, source: Column) -> Column:
    """Check whether a column name or star is unqualified or has a qualifier matching ``source``."""
    qualifier = regexp_extract(name, r"\A(.*)\.", 1)
    source_name = concat(lit("."), coalesce(source["alias"], source["name"]))
    return (qualifier == "") | source_name.endswith(concat(lit("."), qualifier))


def _encode_string_literals(sql: ColumnOrName) -> Column:
    def encode_token(token: Column) -> Column:
        return (
            when(token.startswith("'"), format_string("'%s'", F.hex(token)))
            .when(token.rlike(r"\A(?:--|/\*)"), " ")
            .otherwise(regexp_replace(token, f"[{_COMMA}{_SPACE}{SUBQUERY}]", " "))
        )

    tokens = regexp_extract_all(sql, lit(rf"{STRING_OR_COMMENT}|[^'/-]+|[/-]"), 0)
    return array_join(transform(tokens, encode_token), "")
