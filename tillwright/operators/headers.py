"""Build report headers from store settings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwright.functions.sql import exprs, is_in
from tillwright.operators.conventions import PRINTED_SETTINGS

_SETTING_FIELDS = tuple(dict.fromkeys(PRINTED_SETTINGS.values()))
HEADER_FIELDS = ("title", "title1", "title2", *_SETTING_FIELDS[1:])


def select_settings(store_params: DataFrame) -> DataFrame:
    """Return all settings with the columns ``seq``, ``store``, ``name`` and ``value``."""
    return store_params.selectExpr(
        "seq", "store", "field_id AS name", "field_value AS value"
    )


def current_settings(
    settings: DataFrame, field_map: Mapping[str, str] = PRINTED_SETTINGS
) -> DataFrame:
    """Pivot settings to one row per store, using the latest value of each header field even if it is null."""
    latest_exprs = {}
    for field in _SETTING_FIELDS:
        matches_field = is_in(
            "name", (name for name in field_map if field_map[name] == field)
        )
        latest_exprs[field] = f"max_by(value, IF({matches_field}, seq, NULL))"
    return settings.groupBy("store").agg(*exprs(**latest_exprs))


def apply_store_overrides(headers: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add store-specific extra titles. Stores that appear only in ``overrides`` also get a header."""
    return headers.join(overrides, "store", "full").select("store", *HEADER_FIELDS)


def build_store_headers(
    settings: DataFrame,
    overrides: DataFrame,
    field_map: Mapping[str, str] = PRINTED_SETTINGS,
) -> DataFrame:
    """Build one header record per store from its name/value settings and extra titles."""
    return apply_store_overrides(current_settings(settings, field_map), overrides)
