"""Read and write RFC 4180 CSV files with a header.

Only an empty field is null: ``NA`` (a region code) and ``null`` are read as strings. Whitespace,
quotes, backslashes and line breaks inside a value are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORRUPT_RECORD_COLUMN = "misfit_line"

# Multiline CSV files aren't splittable, so cap the file size to keep reads parallel.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        quoteAll=True,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files with an explicit schema. A header that doesn't match it is an error.

    The added ``misfit_line`` column holds the raw text of malformed records and is null otherwise.
    ``line_sep`` is explicit because auto-detection rewrites line breaks inside values.
    """
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep=line_sep,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    ).csv(path, schema=f"{schema}, {CORRUPT_RECORD_COLUMN} string")
