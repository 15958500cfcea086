"""Tables kept up to date from batches of new rows, safe against a stop at any point.

A ``MaintainedTable`` holds every row received so far, reduced by ``combine``
(for example to one row per key), and a result that ``derive`` computes from
them.  Both are split into hash buckets of a key, and ``derive`` must need only
a bucket's own rows.

* A batch is written once, to a folder of its own.  So it is computed once, and
  many small batches cost no more than their own size.
* ``refresh`` merges all batches written since the last one.  It reads the
  buckets that they touch and writes them anew, beside the old ones.  A small
  file naming the version of each bucket comes last and makes them current.

Nothing current is ever overwritten: after a stop the old version stands, and
the next refresh merges the same batches again.  A batch repeated after it was
merged is ignored.  Buckets replaced by later versions stay on storage for
readers that still use them; expire them with the storage's retention rules.
Size the buckets to about 1 GB of input each.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources import records

BUCKET = "bucket"
VERSION = "version"
DEFAULT_BUCKETS = 64


class MaintainedTable:
    def __init__(self, root: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame],
                 derive: Callable[[DataFrame], DataFrame] = lambda rows: rows, buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        self.combine = combine
        self.derive = derive

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        """Take in the rows of batch number ``epoch`` (a ``foreachBatch`` handler)."""
        batch.write.parquet(f"{self.root}/arrived/{epoch:012d}/{time.time_ns():020d}")

    def upsert(self, rows: DataFrame) -> None:
        """Take in the rows as the next batch and refresh the table."""
        self(rows, self._current(rows.sparkSession)["epoch"] + 1)
        self.refresh(rows.sparkSession, rows.schema)

    def refresh(self, spark: SparkSession, schema: T.StructType,
                publish: Callable[[DataFrame, DataFrame, int], None] | None = None) -> None:
        """Merge the batches taken in since the last refresh; ``schema`` is theirs.

        ``publish`` is called with the new result of the touched buckets, the
        arrived rows and the number of their last batch before they become
        current, so a stop repeats it.
        """
        current = self._current(spark)
        epochs = [e for e in records.names(spark, f"{self.root}/arrived") if int(e) > current["epoch"]]
        written = [path for e in epochs if (path := self._complete(spark, f"{self.root}/arrived/{e}"))]
        if current["schemas"] and not written:
            return
        arrived = spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
        # At most as many small numbers as there are buckets.
        touched = [r[0] for r in arrived.select(self.bucket).distinct().collect()]
        version = uuid.uuid4().hex
        rows = arrived
        if current["schemas"]:
            earlier = {b: v for b, v in current["buckets"].items() if int(b) in touched}
            rows = self._read(spark, "input", earlier, current["schemas"]).unionByName(arrived)
        buckets = {str(b): version for b in touched}
        schemas = {"input": self._write(self.combine(rows), "input", version)}
        state = self._read(spark, "input", buckets, schemas)
        schemas["result"] = self._write(self.derive(state), "result", version)
        epoch = max((int(e) for e in epochs), default=current["epoch"])
        if publish is not None:
            publish(self._read(spark, "result", buckets, schemas), arrived, epoch)
        self._switch(spark, {"epoch": epoch, "buckets": current["buckets"] | buckets, "schemas": schemas})

    def result(self, spark: SparkSession) -> DataFrame:
        """The current result."""
        current = self._current(spark)
        return self._read(spark, "result", current["buckets"], current["schemas"])

    def _write(self, rows: DataFrame, table: str, version: str) -> str:
        # Rebalancing makes few files for each bucket, and still splits a large one over tasks.
        keyed = rows.withColumn(BUCKET, self.bucket)
        keyed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.root}/{table}/{VERSION}={version}")
        return rows.schema.json()

    def _read(self, spark: SparkSession, table: str, buckets: dict[str, str], schemas: dict) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(schemas[table]))
        if not buckets:
            return spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        stored = T.StructType([*schema.fields, T.StructField(VERSION, T.StringType()),
                               T.StructField(BUCKET, T.IntegerType())])
        rows = spark.read.schema(stored).option("basePath", base).parquet(
            *[f"{base}/{VERSION}={v}" for v in sorted(set(buckets.values()))])
        wanted = [f"{v}/{b}" for b, v in buckets.items()]
        return rows.filter(F.concat_ws("/", VERSION, BUCKET).isin(wanted)).select(*schema.names)

    def _complete(self, spark: SparkSession, folder: str) -> str | None:
        """The last completely written copy of a batch."""
        copies = [f"{folder}/{name}" for name in records.names(spark, folder)]
        return next((c for c in reversed(copies) if "_SUCCESS" in records.names(spark, c)), None)

    def _current(self, spark: SparkSession) -> dict:
        return records.latest(spark, f"{self.root}/current") or {"epoch": -1, "buckets": {}, "schemas": None}

    def _switch(self, spark: SparkSession, current: dict) -> None:
        """Make a version current."""
        records.write(spark, f"{self.root}/current", current)
