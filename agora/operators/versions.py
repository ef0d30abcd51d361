"""Versioned keyed tables: newest version per key, state as of an instant, change sets.

A versioned table holds several rows per key, told apart by a version column
(``updated_at`` by default). Rows equal in key and version are copies of one version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(
    df: DataFrame, key: Sequence[str], version: str = "updated_at", tiebreak: Sequence[Column] = ()
) -> DataFrame:
    """One row per key: the row with the greatest version.

    Planned as a ``row_number() = 1`` window, which Spark limits per group before the
    shuffle, so only candidate rows cross the network.
    """
    order = [F.col(version).desc_nulls_last(), *tiebreak]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def state_as_of(df: DataFrame, key: Sequence[str], t, version: str = "updated_at") -> DataFrame:
    """The table as it stood at instant ``t`` (inclusive): newest version with version <= t."""
    return newest_per_key(df.filter(F.col(version) <= F.lit(t)), key, version)


def changed_keys(df: DataFrame, key: Sequence[str], a, b, version: str = "updated_at") -> DataFrame:
    """Distinct keys with a version in the window ``(a, b]``."""
    v = F.col(version)
    return df.filter((v > F.lit(a)) & (v <= F.lit(b))).select(*key).distinct()


def change_set(df: DataFrame, key: Sequence[str], a, b, version: str = "updated_at") -> DataFrame:
    """Rows changed in ``(a, b]``, each in its state at ``b``.

    A key is changed when it has a version inside the window; the newest of those is its
    state at ``b``. So both bounds reach the scan, and only versions in the window are ranked.
    """
    v = F.col(version)
    return newest_per_key(df.filter((v > F.lit(a)) & (v <= F.lit(b))), key, version)


def change_sets(df: DataFrame, key: Sequence[str], bounds: Sequence, version: str = "updated_at") -> DataFrame:
    """The change sets of all windows between consecutive ``bounds``, found in one pass.

    ``change_no`` numbers the windows from 1; the rows of one number are those of ``change_set``
    between its two bounds.
    """
    v = F.col(version)
    inside = df.filter((v > F.lit(bounds[0])) & (v <= F.lit(bounds[-1])))
    number = F.lit(1)
    for bound in bounds[1:-1]:
        number = number + (v > F.lit(bound)).cast("int")
    return newest_per_key(inside.withColumn("change_no", number), [*key, "change_no"], version)


def apply_changes(state: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply numbered change sets to ``state`` one after another: each replaces rows per key and inserts new keys.

    What counts for a key is the last set that holds it, so one sort per key applies them all.
    A row without a key matches no other and stays.
    """
    rows = state.withColumn("change_no", F.lit(0)).unionByName(changes)
    later = Window.partitionBy(*key).orderBy(F.col("change_no").desc())
    keyless = F.lit(False)
    for c in key:
        keyless = keyless | F.col(c).isNull()
    return rows.withColumn("_rank", F.row_number().over(later)).filter((F.col("_rank") == 1) | keyless).drop("_rank", "change_no")
