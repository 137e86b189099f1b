"""DataFrame steps that several operators share. They use built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from tillwright.functions.frames import broadcast_if_small


def to_valid_text(column: str) -> Column:
    """A column as text: null becomes empty, and bytes that are not UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_lookup_struct(
    rows: DataFrame, key: Column, lookup: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Add, as the struct ``name``, the row of the checkpointed ``lookup`` whose column ``key`` equals ``key``.

    Keys that are structs match even where their fields are null. A small lookup is broadcast, so ``rows`` stay where
    they are. A large one takes a shuffle of its own, which lets adaptive execution split a very frequent key.
    """
    side = broadcast_if_small(lookup.select(struct("*").alias(name)), lookup.count())
    return rows.join(side, key == col(name)["key"], how)
