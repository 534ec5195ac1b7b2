"""Joins of rows whose time spans overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(time: Column, days: int) -> Column:
    return F.floor(F.unix_seconds(time.cast("timestamp")) / (86_400 * days))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str], days: int = 30) -> DataFrame:
    """All pairs of rows with equal ``keys`` whose spans overlap, with ``overlap_from`` and ``overlap_to``.

    Both sides have their span in ``since`` (inclusive) and ``until`` (exclusive),
    and no other column name in common but the keys.  Spans are listed under every
    bin of ``days`` days they touch, so that an ordinary equality join brings
    overlapping ones together.  Two spans that share several bins count in the first
    one only.  Long spans take a row per bin, never one per other row.  Empty spans
    and null ends overlap with nothing.
    """
    def binned(side: DataFrame, mark: str) -> DataFrame:
        last = F.col("until") - F.expr("INTERVAL '0.000001' SECOND")
        return (side.where("since < until")
                .withColumn("_bin", F.explode(F.sequence(_bin(F.col("since"), days), _bin(last, days))))
                .withColumnsRenamed({"since": f"_since_{mark}", "until": f"_until_{mark}"}))

    pairs = binned(left, "l").join(binned(right, "r"), [*keys, "_bin"])
    start, end = F.greatest("_since_l", "_since_r"), F.least("_until_l", "_until_r")
    return (pairs.withColumns({"overlap_from": start, "overlap_to": end})
            .where((F.col("overlap_from") < F.col("overlap_to")) & (F.col("_bin") == _bin(F.col("overlap_from"), days)))
            .drop("_bin", "_since_l", "_until_l", "_since_r", "_until_r"))


def hours(since: str, until: str) -> Column:
    """The time between two columns in hours, with fractions."""
    return F.timestamp_diff("MICROSECOND", F.col(since), F.col(until)) / 3.6e9
