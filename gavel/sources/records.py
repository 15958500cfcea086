"""Small JSON records of a job's progress on shared storage.

A record is written under another name first and then renamed, so it is seen
whole or not at all.  The newest record of a folder counts; older ones stay.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none when it does not exist."""
    fs, jpath = _folder(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def latest(spark: SparkSession, folder: str) -> dict | None:
    """The newest record of the folder."""
    found = [n for n in names(spark, folder) if n.endswith(".json")]
    return json.loads(spark.read.text(f"{folder}/{found[-1]}", wholetext=True).first()[0]) if found else None


def write(spark: SparkSession, folder: str, record: dict) -> None:
    name = f"{time.time_ns():020d}"
    fs, hidden = _folder(spark, f"{folder}/_{name}")
    stream = fs.create(hidden, False)
    try:
        stream.write(bytearray(json.dumps(record).encode()))
    finally:
        stream.close()
    if not fs.rename(hidden, _folder(spark, f"{folder}/{name}.json")[1]):
        raise OSError(f"could not write a record to {folder}")
