"""Token-based extraction of table and column references from SQL statements.

Submitted statements can use any dialect and may be invalid, so they are scanned, never parsed or
executed. The scan is conservative: a column name is attributed to every referenced table, and any
wildcard selects all columns. The ``extract_*`` functions and ``has_star`` expect the output of
``normalize_sql``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    contains,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    upper,
    when,
)

from wardstone.functions.text import ColumnOrName, as_column

# Matches a string literal, line comment or block comment, to the end of the statement if unclosed.
# Like ``keyword_pattern``, it matches the first character up front so the scan can skip ahead fast.
STRING_OR_COMMENT = r"['/-](?:(?<=')[^']*'?|(?<=-)-[^\n]*|(?<=/)\*(?s:.*?)(?:\*/|\z))"


def keyword_pattern(keyword: str) -> str:
    """Return a regex that matches the keyword as a standalone token."""
    return rf"{keyword}(?<![\w.]{keyword})(?![\w.])"


_THREE_PART_NAME = r"(?<![\w.])\w*+\.\w*+\.[\w.]*"
_UNQUALIFIED_NAME = r"(?<!\w)\w++(?!\.)"
_SELECT_LIST = rf"(?s){keyword_pattern('SELECT')}(.*?{keyword_pattern('FROM')}|.*)"
_STAR = rf"(?:{keyword_pattern('SELECT')}|{keyword_pattern('DISTINCT')}|[,.])\s*+\*"


def normalize_sql(sql: ColumnOrName) -> Column:
    """Uppercase the statement and strip string literals, comments and double quotes."""
    # Some non-ASCII letters become ASCII when uppercased, which would merge adjacent tokens.
    is_ascii = length(sql) == octet_length(sql)
    ascii_sql = when(is_ascii, as_column(sql)).otherwise(
        regexp_replace(sql, r"[^\x00-\x7F]", "?")
    )
    return upper(replace(regexp_replace(ascii_sql, STRING_OR_COMMENT, " "), lit('"')))


def extract_table_references(sql: ColumnOrName) -> Column:
    """Extract DATABASE.SCHEMA.TABLE tokens in order, including duplicates."""
    return regexp_extract_all(sql, lit(_THREE_PART_NAME), 0)


def extract_referenced_names(sql: ColumnOrName) -> Column:
    """Extract distinct candidate column names: the part of each token after its last dot."""
    return array_distinct(regexp_extract_all(sql, lit(_UNQUALIFIED_NAME), 0))


def extract_selected_names(sql: ColumnOrName) -> Column:
    """Extract the names referenced between each SELECT and the next FROM."""
    return extract_referenced_names(
        concat_ws(" ", regexp_extract_all(sql, lit(_SELECT_LIST), 1))
    )


def has_star(sql: ColumnOrName) -> Column:
    """Check for a ``*`` or ``alias.*`` wildcard, ignoring ``count(*)`` and multiplication."""
    return contains(sql, lit("*")) & regexp_like(sql, lit(_STAR))
