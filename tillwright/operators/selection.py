"""Filter and list drawers."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, lit, when

from tillwright.functions.dates import date_argument
from tillwright.functions.frames import union_all
from tillwright.functions.sql import exprs, is_in
from tillwright.schemas import DRAWER_KEY
from tillwright.session import checkpointed
from tillwright.sources.inputs import Tills

_MAX_LISTED_DAYS = 1_000
_MAX_BROADCAST_KEYS = 500_000


def filter_drawer_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that belong to a drawer (non-null ``ws``)."""
    return rows.where("ws IS NOT NULL")


def select_drawers(
    rows: DataFrame,
    store: str | None = None,
    day: date | str | None = None,
    ws: str | None = None,
) -> DataFrame:
    """Filter rows by store, business date and workstation. An omitted filter matches every value.

    Date strings may use ``-`` or ``/``. The filters are pushed down to the scan for partition pruning.
    """
    return rows.where(_build_selection_predicate(store, day, ws))


def label_selections(
    rows: DataFrame, selections: Mapping[str, Mapping[str, date | str]]
) -> DataFrame:
    """Apply several named selections in one scan, returning each row once per matching ``selection``."""
    predicates = {
        name: _build_selection_predicate(**filters)
        for name, filters in selections.items()
    }
    labels = array(*(when(predicate, name) for name, predicate in predicates.items()))
    matched_df = rows.where(reduce(or_, predicates.values()))
    return matched_df.select(explode(labels).alias("selection"), "*").where(
        "selection IS NOT NULL"
    )


class Scope:
    """The drawers or store-days that a job processes, defined by a DataFrame of keys.

    A run usually covers only a few days of the full history, so those dates are pushed down to the scans as a
    filter. The keys are counted, and broadcast only if ``is_small`` is true.
    """

    def __init__(self, keys: DataFrame):
        self.keys = checkpointed(keys.dropna().distinct())
        key_counts_by_day = dict(
            self.keys.groupBy("dt").count().limit(_MAX_LISTED_DAYS + 1).collect()
        )
        all_days_collected = len(key_counts_by_day) <= _MAX_LISTED_DAYS
        self._days = sorted(key_counts_by_day) if all_days_collected else None
        self.is_small = (
            all_days_collected
            and sum(key_counts_by_day.values()) <= _MAX_BROADCAST_KEYS
        )
        self.is_empty = not key_counts_by_day

    def keep(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to the scope's keys on their common columns. A large scope requires a shuffle."""
        return self._join(self._on_its_days(rows), "left_semi")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Pre-filter ``rows`` without a shuffle. The result may be a superset of what ``keep`` returns."""
        return self.keep(rows) if self.is_small else self._on_its_days(rows)

    def leave_out(self, rows: DataFrame) -> DataFrame:
        """Anti-join ``rows`` to the scope's keys, returning the complement of ``keep``."""
        return self._join(rows, "left_anti")

    def _on_its_days(self, rows: DataFrame) -> DataFrame:
        if self._days is None or "dt" not in rows.columns:
            return rows
        return rows.where(is_in("dt", self._days) if self._days else "false")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        join_key = [column for column in self.keys.columns if column in rows.columns]
        keys = broadcast(self.keys) if self.is_small else self.keys
        return rows.join(keys, join_key, how).selectExpr(*rows.columns)


def list_drawers(tills: Tills) -> DataFrame:
    """Return every drawer found in any till table, with its row count per table."""
    tables = {
        "payment_rows": tills.payments,
        "payout_rows": tills.payouts,
        "invoice_rows": tills.invoices,
        "action_rows": tills.action_log,
    }
    combined_df = union_all(
        filter_drawer_rows(df).selectExpr(*DRAWER_KEY, f"true AS {name}")
        for name, df in tables.items()
    )
    return combined_df.groupBy(*DRAWER_KEY).agg(
        *exprs(**{name: f"count({name})" for name in tables})
    )


def _build_selection_predicate(
    store: str | None = None, day: date | str | None = None, ws: str | None = None
) -> Column:
    filters = {
        "store": store,
        "dt": None if day is None else date_argument(day),
        "ws": ws,
    }
    return reduce(
        and_,
        (
            col(column) == value
            for column, value in filters.items()
            if value is not None
        ),
        lit(True),
    )
