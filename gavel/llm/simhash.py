"""Near-duplicate documents by SimHash: fingerprints, exact tiled comparison, groups.

Every text gets a 64-bit fingerprint of its word shingles.  Equal fingerprints
are first reduced to one.  The rest are laid out in tiles: two fingerprints
that differ in at most ``radius`` bits agree on at least two of ``radius + 2``
bands of bits, so only fingerprints that share two bands meet in a tile.
Within a tile they are sorted by population count and compared with exclusive-or
and bit counts, skipping all pairs whose population counts differ by more than
the radius.  A tile that very many fingerprints share is cut into pairs of
slices, which separate tasks compare.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import components
from gavel.llm.text import NOT_SPACE, slices, split_words
from gavel.plans.common import materialize
from gavel.session import ship_package

SHINGLE = 4  # words
RADIUS = 4  # bits
TILE = 4096  # fingerprints of a tile that are compared in one task
PAIRS = 1_000_000  # links that a task holds before it joins them into groups
BITS = 64


def shingle_hashes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every text's shingles, and the number of each text's first shingle.

    Shingles are ``size`` words, A-Z lower-cased, joined by one space; a text
    of fewer words has one shingle of all its words, a text without words none.
    """
    words = split_words(column, NOT_SPACE, lower=True)
    keep = NOT_SPACE[words.data]
    keep[words.end[words.end < len(keep)]] = True  # the byte after a word becomes its space
    spaced = words.data.copy()
    spaced[~NOT_SPACE[words.data]] = 0x20
    lengths = words.end - words.start
    # Words that touch (one text's last and the next one's first) share no byte for a space.
    apart = np.ones(len(lengths), bool)
    if len(lengths):
        apart[:-1] = words.end[:-1] < words.start[1:]
        apart[-1] = words.end[-1] < len(keep)
    packed = spaced[keep].tobytes()
    begin = np.concatenate([[0], np.cumsum(lengths + apart)])[:-1]
    counts = np.diff(words.first)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    start = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], shingles)
    last = start + np.repeat(np.minimum(counts, size), shingles) - 1
    digest = xxhash.xxh64_intdigest
    values = [digest(packed[a:b], 42) for a, b in zip(begin[start].tolist(), (begin[last] + lengths[last]).tolist())]
    return np.array(values, np.uint64), first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text a 64-bit value whose bits are set in over half of the text's hashes (0 without hashes)."""
    out = np.zeros(len(first) - 1, np.uint64)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS)
    ones = np.add.reduceat(bits, first[some], axis=0, dtype=np.int32)
    out[some] = np.packbits(2 * ones > np.diff(first)[some, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, fingerprint as a signed long) of every document; a text without words has fingerprint zero."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = majority_bits(*shingle_hashes(batch.column("text"), shingle))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(sign, "doc_id long, bits long")


def join_groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 linked by (a, b): the smallest node that each can reach."""
    low = np.arange(size)
    while True:
        least = np.minimum(low[a], low[b])
        if (low[a] == least).all() and (low[b] == least).all():
            return low
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low[low] != low).any():
            low = low[low]


def close_pairs(group: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` bits inside each group (a spanning forest).

    Rows come sorted by group and population count, so the rows at distance 1, 2,
    3, ... are compared in one sweep each, and a row drops out as soon as its
    group ends or the population counts differ beyond the radius.
    """
    weight = np.bitwise_count(bits).astype(np.int16)
    ends = np.searchsorted(group, group, side="right")
    active = np.arange(len(bits))
    left, right, held, step = [], [], 0, 0
    while len(active):
        step += 1
        active = active[active + step < ends[active]]
        active = active[weight[active + step] - weight[active] <= radius]
        near = active[np.bitwise_count(bits[active] ^ bits[active + step]) <= radius]
        left.append(near)
        right.append(near + step)
        held += len(near)
        if held > PAIRS or not len(active):
            low = join_groups(len(bits), np.concatenate(left), np.concatenate(right))
            moved = np.flatnonzero(low != np.arange(len(bits)))
            left, right, held = [moved], [low[moved]], 0
    return (left[0], right[0]) if left else (np.zeros(0, int), np.zeros(0, int))


def _compare(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0  # its tile may go on
            held = [x[last:] for x in rows]
            yield from linked([x[:last] for x in rows])
        if held is not None:
            yield from linked(held)

    def linked(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        tile, bits, node = rows
        if len(tile) < 2:
            return
        bits = bits.view(np.uint64)
        order = np.lexsort((np.bitwise_count(bits), tile))
        a, b = close_pairs(tile[order], bits[order], radius)
        node = node[order]
        yield pa.record_batch([pa.array(node[a]), pa.array(node[b])], ["a", "b"])
    return link


def near_links(distinct: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``radius`` bits.

    ``distinct`` has one row per fingerprint: bits and node.  The links connect
    exactly the groups that all pairs within the radius connect; pairs that
    other links already connect may be left out.
    """
    bands = radius + 2
    edges = [BITS * i // bands for i in range(bands + 1)]
    band = [F.shiftrightunsigned("bits", lo).bitwiseAND(F.lit((1 << hi - lo) - 1)) for lo, hi in zip(edges, edges[1:])]
    keys = F.array(*[F.xxhash64(F.lit(i), F.lit(j), band[i], band[j]) for i, j in combinations(range(bands), 2)])
    laid = distinct.select("bits", "node", F.explode(keys).alias("tile"))
    crowded = materialize(laid.groupBy("tile").count().where(F.col("count") > tile)
                          .select("tile", F.ceil(F.col("count") / tile).cast("int").alias("n")))
    if crowded.isEmpty():
        cut = laid
    else:
        own = F.pmod(F.xxhash64("bits"), F.col("n")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda other: F.xxhash64(
            F.col("tile"), F.least(own, other), F.greatest(own, other)))
        cut = (laid.join(crowded, "tile", "left")
               .select("bits", "node", F.explode(F.when(F.col("n").isNull(), F.array("tile")).otherwise(pairs)).alias("tile")))
    return (cut.select("tile", "bits", "node").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_compare(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; component_id is the smallest doc_id that links reach.  Null, empty and
    blank texts have fingerprint zero and are linked like any other.  Repeated
    rows give repeated rows.  A row without doc_id takes the component of its
    fingerprint and never names one.
    """
    signed = materialize(fingerprints(docs, shingle))
    distinct = materialize(signed.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))
    groups = components(near_links(distinct, radius))
    named = (distinct.join(groups, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id")))
    return signed.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    Columns stay as they are; rows without doc_id are kept.
    """
    copies = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
