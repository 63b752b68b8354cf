"""Column names of tables that operators know little about."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def other_names(docs: DataFrame, made: Iterable[str]) -> list[str]:
    """The columns of ``docs`` but for those that an operator makes itself; case does not matter, as in Spark."""
    taken = {name.lower() for name in made}
    return [name for name in docs.columns if name.lower() not in taken]


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{name.replace('`', '``')}`")


def packed(docs: DataFrame, made: Iterable[str]) -> Column:
    """The other columns as one struct, ``row``."""
    return F.struct(*map(column, other_names(docs, made))).alias("row")


def unpacked(docs: DataFrame, made: Iterable[str]) -> list[Column]:
    """The other columns again, out of the struct ``row``."""
    return [F.col("row")[name].alias(name) for name in other_names(docs, made)]
