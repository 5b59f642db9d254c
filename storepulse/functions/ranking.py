"""Grouped top-k and ordered collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs) -> list:
    if isinstance(xs, (str, Column)):
        return [xs]
    return list(xs)


def top_k(df: DataFrame, by, order: Sequence, k: int | None, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every ``by`` group under ``order`` (which must be total).

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit`` before the shuffle,
    so a hot group sends at most k rows per map task.
    """
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def ordered_collect(order_fields: Sequence[str], value_fields: Sequence[str], alias: str) -> Column:
    """Aggregate expression: collect structs and sort them by ``order_fields`` ascending.

    Returns an array of structs holding order and value fields; callers project what they need.
    """
    fields = list(order_fields) + [f for f in value_fields if f not in order_fields]
    return F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(alias)


def event_is(col: str | Column, name: str) -> Column:
    """Event type test that ignores case and padding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c)) == F.lit(name)


def non_empty(col: str) -> Column:
    """True for a non-null, non-empty string."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))
