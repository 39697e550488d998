"""Retention: compute each row's expiration date and disposition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    isnotnull,
    last_day,
    lit,
    lower,
    regexp_extract,
    when,
)

from wardstone.functions.text import trim_whitespace
from wardstone.functions.times import date_of
from wardstone.operators.rulebook import TABLE

KEEP = "keep"
ARCHIVE = "archive"
DELETE = "delete"

# The column that marks the start of the retention period for each governed data table.
TRIGGER_COLUMNS = {
    "customers": "closed_date",
    "product_usage_events": "event_ts",
    "support_tickets": "closed_at",
    "customer_exports": "batch_created_at",
}

_PERIOD_PATTERN = r"(?i)\A(\d{1,3}) (day|month|year)s?\z"


class RetentionSchedule(NamedTuple):
    """A table's retention period and the action to take on expiration."""

    length: int
    unit: str
    action: str | None


def load_schedules(
    tables: DataFrame, full_table_names: Sequence[str]
) -> dict[str, RetentionSchedule]:
    """Return the schedule for each named table with a parsable period, such as ``15 months``."""
    period = trim_whitespace("retention_period")
    schedules = tables.filter(
        col(TABLE).isin(*full_table_names) & period.rlike(_PERIOD_PATTERN)
    ).select(
        TABLE,
        regexp_extract(period, _PERIOD_PATTERN, 1).try_cast("int"),
        lower(regexp_extract(period, _PERIOD_PATTERN, 2)),
        "retention_action",
    )
    return {
        name: RetentionSchedule(*schedule) for name, *schedule in schedules.collect()
    }


def is_due(
    trigger_column: str, schedule: RetentionSchedule | None, sweep_date: date
) -> Column:
    """Return whether a row is due for archival or deletion on ``sweep_date``. Never null.

    Rows without a trigger date, a schedule or a known action are retained. The period is
    subtracted from the sweep date so that the predicate can be pushed down to the scan.
    """
    if schedule is None or schedule.action not in (ARCHIVE, DELETE):
        return lit(False)
    cutoff_date = _add_periods(lit(sweep_date), schedule, -1)
    if schedule.unit != "day" and (sweep_date + timedelta(days=1)).day == 1:
        # Extend the cutoff to month end: a longer month's extra days expire on a shorter one's last day.
        cutoff_date = last_day(cutoff_date)
    return isnotnull(trigger_column) & (col(trigger_column) < date_add(cutoff_date, 1))


def with_disposition(
    df: DataFrame,
    trigger_column: str,
    schedule: RetentionSchedule | None,
    sweep_date: date,
) -> DataFrame:
    """Add ``expires_on`` and the ``disposition`` as of ``sweep_date``."""
    expires_on = (
        _add_periods(date_of(trigger_column), schedule, 1)
        if schedule
        else lit(None).cast("date")
    )
    due_action = when(
        is_due(trigger_column, schedule, sweep_date), schedule and schedule.action
    )
    return df.withColumns(
        {"expires_on": expires_on, "disposition": due_action.otherwise(KEEP)}
    )


def _add_periods(
    start_date: Column, schedule: RetentionSchedule, periods: int
) -> Column:
    offset = periods * schedule.length
    if schedule.unit == "day":
        return date_add(start_date, offset)
    return add_months(start_date, offset * (12 if schedule.unit == "year" else 1))
