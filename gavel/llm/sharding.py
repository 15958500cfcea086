"""Cutting a corpus into shards of bounded size by extendible hashing.

Documents are dealt by the leading bits of a hash.  The directory starts with
one bucket; only buckets over the byte limit are split on one more bit, until
every shard fits.  The directory is worked out on sums per hash prefix, so a
round costs far less than reading the documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.plans.common import materialize

LIMIT = 64 << 20  # bytes of text in a shard
FINE = 8  # bits by which the sums are finer than shards of even size
HASH_BITS = 64
# Directory entries that are sent to every task (about 50 bytes each); a larger directory is joined by shuffling.
MOST_SENT = 1_000_000


def prefix(hashed: Column | str, bits: Column | int) -> Column:
    """The leading ``bits`` bits of a 64-bit hash as a number (0 for no bits)."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    hashed = F.col(hashed) if isinstance(hashed, str) else hashed
    # Shifts count modulo 64, so no bits at all must be told apart.
    return F.when(bits == 0, 0).otherwise(F.call_function("shiftrightunsigned", hashed, (HASH_BITS - bits).cast("int")))


def split_buckets(cells: DataFrame, limit: int, finest: int) -> DataFrame:
    """Split oversized buckets bit by bit: ``cells`` (hashed, n_bytes, depth) with final depths and shard sizes.

    A bucket stays whole once it fits, at ``finest`` bits, or if all of it has one and the same full hash.
    """
    while True:
        bucket = ["depth", "bucket"]
        placed = cells.select("hashed", "n_bytes", "depth", prefix("hashed", F.col("depth")).alias("bucket"))
        sizes = placed.groupBy(bucket).agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("cells"))
        placed = materialize(placed.join(sizes, bucket))
        over = (F.col("shard_bytes") > limit) & (F.col("depth") < finest)
        if finest == HASH_BITS:
            over &= F.col("cells") > 1
        if placed.where(over).isEmpty():
            return placed
        cells = placed.select("hashed", "n_bytes", F.when(over, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"))


def directory(sized: DataFrame, limit: int) -> DataFrame:
    """(depth, bucket, shard_bytes) of every shard for documents given as (hashed, n_bytes)."""
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(HASH_BITS, max(0, math.ceil(math.log2(max(total / limit, 1)))) + FINE)
    start = F.lit(0).alias("depth")
    cell = F.call_function("shiftleft", prefix("hashed", bits), F.lit(HASH_BITS - bits))
    found = split_buckets(sized.groupBy(cell.alias("hashed")).agg(F.sum("n_bytes").alias("n_bytes"))
                          .select("hashed", "n_bytes", start), limit, bits)
    fits = found.where(F.col("shard_bytes") <= limit).select("depth", "bucket", "shard_bytes").distinct()
    over = materialize(found.where(F.col("shard_bytes") > limit).select("bucket").distinct())
    if over.isEmpty():
        return materialize(fits)
    # Very long documents, or many under one key: split their own hashes further.
    inside = (sized.withColumn("bucket", prefix("hashed", bits)).join(F.broadcast(over), "bucket", "left_semi")
              .groupBy("hashed").agg(F.sum("n_bytes").alias("n_bytes")).select("hashed", "n_bytes", F.lit(bits).alias("depth")))
    return materialize(fits.union(split_buckets(inside, limit, HASH_BITS).select("depth", "bucket", "shard_bytes").distinct()))


def shard_directory(docs: DataFrame, limit: int = LIMIT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(depth, bucket, shard_bytes) of the shards that ``docs`` need."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return directory(materialize(docs.select(document_hash(id_column, text_column).alias("hashed"), size.alias("n_bytes"))), limit)


def document_hash(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.lit("shard"), id_column, text_column)


def sharded(docs: DataFrame, limit: int = LIMIT, id_column: str = "doc_id", text_column: str = "text",
            shards: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``shard`` (its hash prefix as bits after an ``s``) and ``shard_bytes``.

    The bytes of a shard's texts add up to ``limit`` at most, unless one
    document alone, or equal rows (same id and text), exceed it; these get a shard of
    their own.  Null and empty texts take no bytes.  Existing columns named
    shard and shard_bytes are replaced.  ``shards`` is the directory of ``docs``, where it is known already.
    """
    docs = docs.drop("shard", "shard_bytes")
    hashed = document_hash(id_column, text_column)
    shards = shard_directory(docs, limit, id_column, text_column) if shards is None else shards
    depths = sorted(r[0] for r in shards.select("depth").distinct().collect())  # 65 at most
    small = shards.count() <= MOST_SENT
    names = ["_hashed"]
    while set(names) & set(docs.columns):
        names = [names[0] + "_"]
    key, found = names[0], docs.withColumn(names[0], hashed)
    for depth in depths:  # a document lies in one bucket of one depth
        own = shards.where(F.col("depth") == depth).select(
            F.col("bucket").alias(f"{key}{depth}"), F.col("shard_bytes").alias(f"{key}b{depth}"))
        found = found.withColumn(f"{key}{depth}", prefix(key, depth)).join(
            F.broadcast(own) if small else own, f"{key}{depth}", "left")
    bits = {d: F.concat(F.lit("s"), F.right(F.lpad(F.bin(f"{key}{d}"), HASH_BITS, "0"), F.lit(d))) for d in depths}
    return found.select(
        *docs.columns,
        F.coalesce(*[F.when(F.col(f"{key}b{d}").isNotNull(), bits[d]) for d in depths], F.lit("s")).alias("shard"),
        F.coalesce(*[F.col(f"{key}b{d}") for d in depths], F.lit(0)).cast("long").alias("shard_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT) -> None:
    """Write each shard as one Parquet folder ``shard=<bits>`` below ``path``."""
    shards = shard_directory(docs, limit)
    # As many tasks as shards: each writes a few at most, however large the corpus.
    tasks = max(shards.count(), 1)
    sharded(docs, limit, shards=shards).repartition(tasks, "shard").write.partitionBy("shard").parquet(path)
