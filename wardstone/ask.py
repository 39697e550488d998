"""Single-request API to the decision layer, for notebooks and scripts.

Each method runs the same operator as the batch jobs, on one request, and returns a DataFrame::

    layer = DecisionLayer(spark, "/data/governance")
    layer.authorize("hub.main.customers", intended_use="marketing").show()
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardstone.functions import request, verdicts
from wardstone.functions.text import normalize_identifier
from wardstone.operators import catalog, decision_log, explanations, history
from wardstone.operators.discovery import Search
from wardstone.operators.rulebook import TABLE
from wardstone.plans.inputs import build_decider, evidence, create_requests
from wardstone.sources.store import TableStore
from wardstone.sources.tables import read_table


class DecisionLayer:
    """Query interface to the catalog and rules in ``data_dir``.

    If ``offline`` is set, decisions are made without reading the rules.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *, offline: bool = False
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.offline = offline

    def discover(self, **filters: object) -> DataFrame:
        """Return the governed tables matching ``filters``, which are fields of ``Search``."""
        return self._read("governed_tables").filter(Search(**filters).condition())

    def context(self, table_name: str) -> DataFrame:
        """Return a table's policy summary, business context, lineage, retention and contacts.

        As with ``rules`` and ``column_meaning``, ``status`` is ``error`` for an ungoverned table.
        """
        tables_df, rules_df = (
            self._read(n, table_name) for n in ("governed_tables", "deployed_rules")
        )
        return self._or_error(table_name, catalog.decision_context(tables_df, rules_df))

    def rules(self, table_name: str, column_names: Sequence[str] = ()) -> DataFrame:
        """Return a table's usage, validation and transfer rules, optionally filtered by column."""
        tables_df, rules_df = (
            self._read(n, table_name) for n in ("governed_tables", "deployed_rules")
        )
        if column_names:
            rules_df = catalog.rules_on_columns(rules_df, column_names)
        return self._or_error(table_name, catalog.table_rules(tables_df, rules_df))

    def column_meaning(
        self, table_name: str, column_names: Sequence[str] = ()
    ) -> DataFrame:
        """Describe the given columns of a table, or all columns if none are given."""
        tables_df, columns_df = (
            self._read(n, table_name) for n in ("governed_tables", "column_details")
        )
        request_df = self._request(
            table_name=table_name, column_names=list(column_names)
        )
        return catalog.column_meaning(request_df, tables_df, columns_df).drop(
            "request_id"
        )

    def authorize(self, table_name: str, **context: object) -> DataFrame:
        """Decide whether a table may be used. ``context`` accepts ``request.REQUEST_FIELDS``."""
        return self._decide(
            self._request(table_name=table_name, **context), by_sql=False
        )

    def validate(self, sql_text: str, **context: object) -> DataFrame:
        """Decide whether a statement may run. ``context`` accepts ``request.REQUEST_FIELDS``."""
        return self._decide(self._request(sql_text=sql_text, **context), by_sql=True)

    def explain(self, evidence_id: str, log: str | None = None) -> DataFrame:
        """Look up an evidence ID in the logged replies, or the decision log stored at ``log``."""
        request_df = create_requests(
            self.spark, {"request_id": evidence_id, "evidence_id": evidence_id}
        )
        return history.explain(
            request_df, evidence(self.spark, self.data_dir, log)
        ).drop("request_id")

    def explain_fully(self, evidence_id: str, log: str) -> DataFrame:
        """Return the rules, instructions, scores and columns to mask logged with a decision."""
        log_df = decision_log.read_log(
            decision_log.open_log(TableStore(self.spark, log))
        )
        return explanations.flattened(log_df.filter(col("evidence_id") == evidence_id))

    def _or_error(self, table_name: str, result_df: DataFrame) -> DataFrame:
        request_df = self._request(table_name=table_name).select(
            request.table().alias(TABLE)
        )
        joined_df = request_df.join(
            result_df.withColumn("status", lit("ok")), TABLE, "left"
        )
        return joined_df.fillna("error", ["status"])

    def _read(self, name: str, table_filter: str | None = None) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        return (
            df
            if table_filter is None
            else df.filter(col(TABLE) == normalize_identifier(lit(table_filter)))
        )

    def _request(self, **fields: object) -> DataFrame:
        unknown_fields = sorted(set(fields) - set(request.REQUEST_FIELDS))
        if unknown_fields:
            raise TypeError(f"Unknown request fields: {', '.join(unknown_fields)}")
        request_id = hashlib.sha256(
            json.dumps(fields, sort_keys=True).encode()
        ).hexdigest()[:24]
        return create_requests(self.spark, {"request_id": request_id, **fields})

    def _decide(self, request_df: DataFrame, *, by_sql: bool) -> DataFrame:
        decide = build_decider(self.spark, self.data_dir, offline=self.offline)
        return decide(request_df, by_sql=lit(by_sql), keep=["request_id"]).select(
            "decision",
            "reason_codes",
            verdicts.evidence_id("request_id").alias("evidence_id"),
            verdicts.rationale().alias("rationale"),
            verdicts.required_controls().alias("required_controls"),
            verdicts.obligations().alias("obligations"),
            verdicts.next_step().alias("next_step"),
        )
