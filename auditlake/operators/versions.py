"""Picking the current version from tables that hold several versions of an entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The keys with a tie are marked in a bitmap of at most this many 64-bit words, which bounds its broadcast.
_BITMAP_WORDS = 1 << 22


def version_sort_key(columns: Sequence[str], keys: Sequence[str]) -> Column:
    """A row's non-key columns as one value that sorts by ``last_updated``, then column by column.

    Nulls sort lowest. Any two different rows are ordered, so the winner of a tie does not depend
    on the order in which rows arrive.
    """
    ranked = sorted(columns, key=lambda column: column != "last_updated")
    return F.struct(*[column for column in ranked if column not in keys])


def get_latest_records(rows: DataFrame, *keys: str) -> DataFrame:
    """Each key's greatest row by :func:`version_of`, taken whole.

    This is an aggregate rather than a window, so every task reduces its own rows before the
    shuffle and a key with millions of copies costs one row per task.
    """
    winners = rows.groupBy(*keys).agg(
        F.max(version_sort_key(rows.columns, keys)).alias("version")
    )
    return winners.select([c if c in keys else f"version.{c}" for c in rows.columns])


def get_latest_columns(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The key and some columns of :func:`latest`, without shuffling the others for most keys.

    The other columns matter only where a key's last rows tie on ``last_updated`` and differ in the wanted
    ones. Those keys are marked in a bitmap, and a second scan shuffles whole rows only if their bit is
    set. A key that shares a bit by chance costs a little more, but its result is the same. Rows
    without a key are left out.
    """
    rows = rows.where(F.col(key).isNotNull())
    wanted = F.struct(*columns)
    newest_first = -F.unix_micros("last_updated")
    extremes = [
        F.max(F.struct("last_updated", wanted.alias("wanted")))["wanted"].alias(
            "greatest"
        ),
        F.min(F.struct(newest_first, wanted.alias("wanted")))["wanted"].alias("least"),
    ]
    narrow = rows.groupBy(key).agg(*extremes)
    # Unlike a remainder, a mask cannot be null. So no filter sets the two uses of ``narrow`` apart, and it runs once.
    word = F.xxhash64(key).bitwiseAND(_BITMAP_WORDS - 1)
    bit = F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")
    bitmap = (
        narrow.where("greatest != least")
        .groupBy(word.alias("word"))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias(
                "bits"
            )
        )
    )
    tied = (
        rows.withColumn("word", word)
        .join(F.broadcast(bitmap), "word")
        .where(F.getbit("bits", bit) == 1)
        .groupBy(key)
        .agg(*extremes, F.max(version_sort_key(rows.columns, [key])).alias("version"))
        .where("greatest != least")
    )
    settled = narrow.where("greatest = least").select(key, "greatest.*")
    return settled.union(tied.select(key, *[f"version.{column}" for column in columns]))


def changed_columns(new: str, old: str, columns: Sequence[str]) -> Column:
    """The names of the fields in which two structs differ, joined by commas. Null equals null."""
    names = ", ".join(
        f"IF({new}.{column} <=> {old}.{column}, NULL, '{column}')" for column in columns
    )
    return F.expr(f"concat_ws(',', {names})")
