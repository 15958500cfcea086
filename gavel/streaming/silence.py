"""Alarms for a lake that falls silent, raised by timers while no row arrives.

The state of the stream is the first and last arrival of each short stretch of
time, so it grows with the time watched and not with the number of objects.
Every stretch also sets a timer for the moment at which its last arrival is too
old.  The timer starts a batch of its own, and the alarms are worked out again.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gavel.operators import monitor as M
from gavel.plans.common import output_dir
from gavel.session import ship_package
from gavel.sources.maintained import MaintainedTable
from gavel.sources.tables import read_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
BOUNDS = "cell long, first_s long, last_s long"


class Stretch(StatefulProcessor):
    """First and last arrival of one stretch of time, and a timer for the last one's alarm.

    Gives a row when either changes, and one when the timer goes off.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bounds = handle.getValueState("bounds", "first_s long, last_s long, alarm_s long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first, last, alarm = self.bounds.get() or (None, None, None)
        seen = (first, last)
        for part in rows:
            first = int(part["first_s"].min()) if first is None else min(first, int(part["first_s"].min()))
            newest = part["last_s"].idxmax()
            if last is None or part["last_s"][newest] > last:
                last, later = int(part["last_s"][newest]), int(part["alarm_s"][newest])
                if alarm is not None:
                    self.handle.deleteTimer(alarm * 1000)
                self.handle.registerTimer(later * 1000)
                alarm = later
        if seen != (first, last):
            self.bounds.update((first, last, alarm))
            yield pd.DataFrame({"cell": [key[0]], "first_s": [first], "last_s": [last]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first, last, _ = self.bounds.get()
        yield pd.DataFrame({"cell": [key[0]], "first_s": [first], "last_s": [last]})


def _reduced(objects: DataFrame, cell: int) -> DataFrame:
    """First and last arrival of each stretch within each Arrow batch: a stretch with very many arrivals sends few rows."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            second = batch["s"].dropna().astype("int64")
            groups = second.groupby(second // cell)
            yield pd.DataFrame({"first_s": groups.min(), "last_s": groups.max()}).rename_axis("cell").reset_index()
    return objects.select(F.unix_seconds("last_modified").alias("s")).mapInPandas(reduce, BOUNDS)


def start_silence_alarms(objects: DataFrame, root: str, trigger: dict | None = None,
                         thresholds: dict[int, int] = M.HOUR_THRESHOLDS, default: int = M.DEFAULT_THRESHOLD
                         ) -> tuple[StreamingQuery, MaintainedTable]:
    """Watch a stream of lake objects; the table holds every alarm that has gone off.

    Runs until it is stopped.  The same ``root`` resumes after a stop without
    lost or repeated alarms; a late object corrects earlier ones.  With the
    trigger ``availableNow`` the stream ends with the rows that are there, and
    the table then also holds the alarm that the last of them will set off.
    """
    spark = objects.sparkSession
    ship_package(spark)
    cell = min([*thresholds.values(), default])
    bounds = _reduced(objects, cell).withColumn("alarm_s", M.alarm_second(F.col("last_s"), thresholds, default))

    def widest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("cell").agg(F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"))

    ends = "availableNow" in (trigger or {})

    def alarms(rows: DataFrame) -> DataFrame:
        found = M.silence_alarms(rows, thresholds, default)
        return found if ends else found.where(F.unix_seconds("alarm_time") <= int(time.time()))

    # The bounds of a year fit in one small file, so the table has a single bucket.
    table = MaintainedTable(root, [F.lit(0)], widest, alarms, buckets=1)

    def merge(batch: DataFrame, epoch: int) -> None:
        table(batch, epoch)
        table.refresh(spark, batch.schema)

    # A query keeps the settings it started with: the state store that has timers, and, if it is to
    # end with the rows that are there, no batches without rows.
    settings = {PROVIDER: ROCKSDB, IDLE_BATCHES: str(not ends).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = (bounds.groupBy("cell").transformWithStateInPandas(Stretch(), BOUNDS, "Update", "ProcessingTime")
                 .writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
                 .trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(merge).start())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return query, table


def stream_silence_alarms(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None,
                          file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every alarm of the object listing that has arrived so far, the one that follows the last arrival included."""
    root = output_dir(spark, "stream_silence_alarms", out_dir)
    objects = read_stream(spark, data_dir, "lake_objects", file_glob, max_files)
    query, table = start_silence_alarms(objects, root, trigger or {"availableNow": True})
    query.awaitTermination()
    table.refresh(spark, spark.createDataFrame([], BOUNDS).schema)  # makes an empty table where nothing has arrived yet
    return table.result(spark)
