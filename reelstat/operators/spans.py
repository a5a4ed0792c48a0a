"""Spans of time in which events follow each other closely, such as sessions.

A sequence of events is one span while each comes at most ``gap`` microseconds after the one
before. Events are first summed up by slots of that length: those of one slot always belong
together. What is then put in order per key is bounded by time, not by the number of events, so a
key with a third of all events is no harder than others. Slots can be summed up in parts, in any
order, and added up later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns that :func:`slots` adds to the keys.
SLOT_COLUMNS = ["slot", "started", "ended", "events"]


def slots(events: DataFrame, keys: list[str], at: str, gap: int) -> DataFrame:
    """First and last time and number of the events in every slot that has any."""
    slot = F.floor(F.unix_micros(at) / F.lit(gap)).alias("slot") if gap > 1 else F.unix_micros(at).alias("slot")
    return events.groupBy(*keys, slot).agg(F.min(at).alias("started"), F.max(at).alias("ended"), F.count(F.lit(1)).alias("events"))


def combined_slots(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Slots of several parts, added up."""
    return parts.groupBy(*keys, "slot").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"))


def numbered_spans(slotted: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Every slot with ``span_start``, the time of the first event of its span."""
    order = Window.partitionBy(*keys).orderBy("slot")
    apart = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    first = slotted.withColumn("_first", F.when(apart.isNull() | (apart > gap), F.col("started")))
    return first.withColumn("span_start", F.last("_first", ignorenulls=True).over(order)).drop("_first")


def spans(slotted: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """One row per span: the keys, started, ended and the number of events."""
    numbered = numbered_spans(slotted, keys, gap)
    return numbered.groupBy(*keys, F.col("span_start").alias("started")).agg(F.max("ended").alias("ended"), F.sum("events").alias("events"))
