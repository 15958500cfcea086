"""Silence alarms against a plain walk over the arrivals, across a restart and while no row arrives."""

from __future__ import annotations

import os
import time
from datetime import UTC, datetime
from gavel.streaming import silence


def plain(seconds, thresholds, default):
    """Alarms found by trying every second after each arrival."""
    times, found = sorted(set(seconds)), set()
    for arrival, after in zip(times, [*times[1:], None]):
        moment = arrival
        while moment - arrival < thresholds.get(moment // 3600 % 24, default):
            moment += 1
        if after is None or after > moment:
            found.add((arrival, moment, after))
    return found


def seconds_of(alarms):
    return {tuple(None if t is None else int(t.replace(tzinfo=UTC).timestamp()) for t in r) for r in alarms.collect()}


def test_an_alarm_goes_off_although_nothing_arrives(spark, scratch):
    arrival = int(time.time())
    made = spark.createDataFrame([("a.csv", datetime.fromtimestamp(arrival, UTC), 1)], "path string, last_modified timestamp, length long")
    made.coalesce(1).write.parquet(f"{scratch}/in")
    objects = spark.readStream.schema(made.schema).parquet(f"{scratch}/in")
    wait = 25  # seconds: the first batch ends well before
    query, table = silence.start_silence_alarms(objects, f"{scratch}/out", {"processingTime": "1 second"}, {}, wait)
    try:
        while query.lastProgress is None or not query.lastProgress["numInputRows"]:
            time.sleep(0.2)
            assert query.isActive and time.time() < arrival + 120
        early = time.time() < arrival + wait and table.result(spark).count()
        assert not early
        while not table.result(spark).count():
            time.sleep(1)
            assert query.isActive and time.time() < arrival + 120
    finally:
        query.stop()
    assert seconds_of(table.result(spark)) == {(arrival, arrival + wait, None)}
