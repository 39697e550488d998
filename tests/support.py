"""Helpers for building tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardstone.plans.statements import load_statement
from wardstone.sources.schemas import SCHEMAS
from wardstone.sources.store import TableStore


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` for each input value, supplied in a column named ``value``."""
    df = make_df(spark, ({"value": value} for value in values), f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def append_parquet_file(input_dir, name, rows):
    """Append one Parquet file to a table to simulate newly arrived data."""
    table_dir = Path(input_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), part_path)


def write_tables(input_dir, **tables):
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_parquet_file(input_dir, name, tables.get(name, ()))
    return str(input_dir)


def read_input_rows(input_dir, name):
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def read_output_rows(spark, output_dir, name, **table_options):
    """Read a job's output table as a list of dicts."""
    return collect_dicts(
        TableStore(spark, output_dir).table(name, **table_options).read()
    )


def read_report(spark, output_dir, name):
    """Read a job's JSON report as a list of dicts."""
    return read_output_rows(spark, output_dir, name, file_format="json")


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def index_by(key, rows):
    """Index dicts by the ``key`` field, whose values must be unique."""
    indexed = {row[key]: row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats so results are comparable across engines."""
    return Counter(
        tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row) for row in rows
    )


def connect_duckdb(input_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            name
        )
    return connection


def assert_equals_sql(columns, rows, sql, input_dir):
    with connect_duckdb(input_dir) as connection:
        expected = connection.execute(sql)
        assert columns == [column[0] for column in expected.description]
        assert to_multiset(rows) == to_multiset(expected.fetchall())


def assert_equals_statement(result_df, name, input_dir):
    assert_equals_sql(
        result_df.columns, result_df.collect(), load_statement(name), input_dir
    )


def get_physical_plan(df):
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def override_spark_conf(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
