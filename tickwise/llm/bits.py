"""Fixed-size membership filters made of plain DataFrame operations.

A filter is a table of 64-bit masks.  It never has more than ``SLOTS / 64`` rows, whatever the
input, so it may always be broadcast.  Keys that were added are always found; a few others may be
found as well, so callers confirm what passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(key.cast("long"), F.lit(slots).cast("long"))


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))


def bits_of(rows: DataFrame, key: Column, slots: int = SLOTS) -> DataFrame:
    """The filter that holds the long ``key`` of every row."""
    slot = _slot(key, slots)
    return (rows.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("mask_no"))
            .agg(F.bit_or(_bit(F.col("slot"))).alias("mask")))


def flag_members(rows: DataFrame, key: Column, bits: DataFrame, name: str, slots: int = SLOTS) -> DataFrame:
    """Adds the boolean ``name``: false only where ``key`` is not in the filter."""
    masks = F.broadcast(bits.select(F.col("mask_no").alias(f"{name}_no"), F.col("mask").alias(f"{name}_mask")))
    slot = _slot(key, slots)
    met = F.coalesce(F.col(f"{name}_mask").bitwiseAND(_bit(slot)) != 0, F.lit(False))
    return (rows.join(masks, F.shiftright(slot, 6) == F.col(f"{name}_no"), "left")
            .withColumn(name, met).drop(f"{name}_no", f"{name}_mask"))


def only_members(rows: DataFrame, key: Column, bits: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The rows whose ``key`` may be in the filter."""
    return flag_members(rows, key, bits, "_met", slots).where("_met").drop("_met")
