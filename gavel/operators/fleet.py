"""How many links need a worker at once, and how many collectors that takes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.parse import utc_hour_start
from gavel.operators.links import EVENT_BLOCK, admissions, unique_events
from gavel.operators.ordering import running_sum

# A worker watches one auction, and an instance runs this many workers.
WORKERS_PER_INSTANCE = 15
HOUR_US = 3_600_000_000


def watch_times(events: DataFrame) -> DataFrame:
    """When each admitted link needed a worker: auction_link, start_time (included), end_time (excluded).

    A watch runs from the admission to the link's next ``completed`` event or,
    when it never completed, to the link's last event.
    """
    admitted = admissions(events).select("event_id", F.lit(1).alias("admits"))
    log = unique_events(events).join(admitted, "event_id", "left")
    numbered = running_sum(log, "event_id", ["admits"], EVENT_BLOCK, keys=["auction_link"]).filter("cum_admits > 0")
    moment = F.struct("event_id", "event_time")
    watches = numbered.groupBy("auction_link", "cum_admits").agg(
        F.min(moment).alias("first"), F.max(moment).alias("last"),
        F.min(F.when(F.col("kind") == "completed", moment)).alias("completed"))
    return watches.select("auction_link", F.col("first.event_time").alias("start_time"),
                          F.coalesce("completed.event_time", "last.event_time").alias("end_time"))


def fleet_demand_by_hour(events: DataFrame, fleet: DataFrame, workers: int = WORKERS_PER_INSTANCE) -> DataFrame:
    """Per UTC hour in which a link needs a worker: the most links at one instant, the
    instances they take at ``workers`` each, and the instances that ran (NULL when no poll tells).

    Starts and ends are counted per instant, and a running sum gives the links
    in need after each.  The start of every hour is an instant too, so an hour
    without events shows the links that are still being watched.
    """
    needed = watch_times(events).filter("end_time > start_time").select(
        F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end"))
    changes = needed.select(F.inline(F.array(F.struct(F.col("start").alias("us"), F.lit(1).alias("change")),
                                             F.struct(F.col("end").alias("us"), F.lit(-1).alias("change")))))
    hours = (needed.agg(F.floor(F.min("start") / HOUR_US).alias("lo"), F.floor(F.max("end") / HOUR_US).alias("hi"))
             .filter("lo IS NOT NULL")
             .select(F.explode(F.sequence("lo", "hi")).alias("hour"))
             .select((F.col("hour") * HOUR_US).alias("us"), F.lit(0).alias("change")))
    instants = changes.unionByName(hours).groupBy("us").agg(F.sum("change").alias("change"))
    peaks = (running_sum(instants, "us", ["change"], 24 * HOUR_US)
             .groupBy(utc_hour_start(F.timestamp_micros("us")).alias("hour_start"))
             .agg(F.max("cum_change").alias("peak_links")).filter("peak_links > 0"))
    running = (fleet.groupBy(utc_hour_start(F.col("as_of")).alias("hour_start"))
               .agg(F.count_distinct("instance_id").alias("instances_running")))
    return peaks.join(running, "hour_start", "left").select(
        "hour_start", F.col("peak_links").cast("long"),
        F.ceil(F.col("peak_links") / workers).cast("long").alias("instances_needed"), "instances_running")
