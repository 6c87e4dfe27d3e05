"""Differences between two versions of a result: by position or by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def positional_diff(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Pair rows with equal ``keys`` (for example section and index) and keep the
    pairs whose ``compare`` columns differ, nulls compared as values, or that
    lack one side. Output: keys, then ``<name>_<column>`` for each side.

    Unlike ``exceptAll``, a row inserted on one side shows as a difference at
    every later position, which is what a positional comparison means.
    """
    ln, rn = names
    a = left.select(*keys, *[F.col(c).alias(f"{ln}_{c}") for c in compare], F.lit(True).alias("_l"))
    b = right.select(*keys, *[F.col(c).alias(f"{rn}_{c}") for c in compare], F.lit(True).alias("_r"))
    joined = a.join(b, list(keys), "full_outer")
    same = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    for c in compare:
        same = same & F.col(f"{ln}_{c}").eqNullSafe(F.col(f"{rn}_{c}"))
    cols = [*keys] + [f"{ln}_{c}" for c in compare] + [f"{rn}_{c}" for c in compare]
    return joined.where(~same).select(*cols)


def keyed_diff(
    left: DataFrame, right: DataFrame, key: str, value: str, names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Keys whose ``value`` differs between the sides or that one side lacks.

    Output: key, ``<left>_<value>``, ``<right>_<value>`` (null where absent).
    """
    ln, rn = names
    a = left.select(key, F.col(value).alias(f"{ln}_{value}"), F.lit(True).alias("_l"))
    b = right.select(key, F.col(value).alias(f"{rn}_{value}"), F.lit(True).alias("_r"))
    joined = a.join(b, key, "full_outer")
    same = F.col("_l").isNotNull() & F.col("_r").isNotNull() & F.col(f"{ln}_{value}").eqNullSafe(F.col(f"{rn}_{value}"))
    return joined.where(~same).select(key, f"{ln}_{value}", f"{rn}_{value}")
