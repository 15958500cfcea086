"""Near-duplicate documents by MinHash: similarity sketches, bands, exact verification, groups.

A document is the set of its word shingles.  Its sketch is filled in rounds:
each round throws every shingle into a bin and fills the bins that are still
empty, and after as many rounds as there are bins the rest are filled one by
one, so every coordinate holds a value however small the set is, and the share of equal
coordinates stays close to the similarity.  Documents that agree on all
coordinates of a band are candidates.

Candidates are confirmed on their whole sets.  First each document meets only
the smallest document of its bands, which settles groups of copies of any size
with one comparison a member.  Only bands that still hold documents of
different groups are then compared throughout, in tiles of bounded size, and
there only across groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import components
from gavel.llm.text import NOT_SPACE, hash_words, mix, slices, split_words
from gavel.plans.common import materialize
from gavel.session import ship_package

SHINGLE = 5  # words
PERCENT = 85  # least similarity: shared shingles in a hundred of the union
BANDS, ROWS = 36, 6  # at 85 % similarity all bands differ for one pair in 25 million
TILE = 2_000_000  # shingles of a tile that are compared in one task
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
STEP = 0x9E3779B97F4A7C15


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of every text as ascending 64-bit hashes, and the number of each text's first one.

    A text of fewer than ``size`` words has one shingle of all its words, a
    text without words none.
    """
    words = split_words(column, NOT_SPACE, lower=True)
    hashes = hash_words(words)
    counts = np.diff(words.first)
    found = [np.zeros(0, np.uint64)]
    whole = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        whole = whole * np.uint64(STEP) + hashes[k:k + len(whole)]
    whole = mix(whole)
    for start, count in zip(words.first.tolist(), counts.tolist()):
        if count >= size:
            found.append(np.unique(whole[start:start + count - size + 1]))
        elif count:
            value = np.full(1, count, np.uint64)
            for h in hashes[start:start + count]:
                value = mix(value * np.uint64(STEP) + h)
            found.append(value)
        else:
            found.append(found[0])
    return np.concatenate(found), np.cumsum([len(x) for x in found])


def sketches(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each set of hashes; an empty set's row is EMPTY."""
    sizes = np.diff(first)
    out = np.full((len(sizes), bins), EMPTY)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for i in range(bins):
        placed = mix(values ^ np.uint64(STEP * (i + 1) & 0xFFFFFFFFFFFFFFFF))
        place = ((placed >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        height = (mix(placed) >> np.uint64(12)) | np.uint64(i << 52)  # later rounds lie above all earlier ones
        np.minimum.at(flat, owner * bins + place.astype(np.int64), height)
        stay = (out == EMPTY).any(axis=1)[owner]
        values, owner = values[stay], owner[stay]
        if not len(values):
            return out
    start = np.flatnonzero(np.diff(owner, prepend=-1))
    rows = owner[start]
    for i in range(bins):
        height = (mix(values ^ np.uint64(STEP * (bins + i + 1) & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(12)) | np.uint64(bins + i << 52)
        out[rows, i] = np.minimum(out[rows, i], np.minimum.reduceat(height, start))
    return out


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each sketch."""
    parts = sketch.reshape(len(sketch), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        key = mix(key * np.uint64(STEP) + parts[:, :, k])
    return key


def signatures(docs: DataFrame, shingle: int = SHINGLE, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands): size, 128-bit digest and band keys of each document's set of shingles."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = shingle_sets(batch.column("text"), shingle)
            sizes, some = np.diff(first), np.flatnonzero(np.diff(first))
            digest = np.zeros((len(sizes), 2), np.uint64)
            for k in range(2):
                if len(some):
                    digest[some, k] = np.add.reduceat(mix(values ^ np.uint64(k + 1)), first[some])
            keys = band_keys(sketches(values, first, bands * rows), bands)
            keys = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.array([x.tobytes() for x in digest], pa.binary()), keys],
                                  ["doc_id", "n_shingles", "set_id", "bands"])
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` elements that share so many are alike in ``percent`` or more of their union."""
    return 100 * shared >= percent * (a + b - shared)


def _verify(shingle: int, percent: int):
    """Keep the pairs whose whole texts are alike."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "b_text"):
            texts = pa.chunked_array([batch.column("a_text"), batch.column("b_text")]).combine_chunks().dictionary_encode()
            values, first = shingle_sets(texts.dictionary, shingle)
            sets = np.split(values, first[1:-1])
            a, b = np.split(texts.indices.to_numpy(), 2)
            shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)], np.int64)
            sizes = np.diff(first)
            links = pa.array(similar(shared, sizes[a], sizes[b], percent))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(links)
    return check


def tile_links(values: np.ndarray, first: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups; sets that a link has joined count as one group from then on."""
    sizes, group = np.diff(first), group.copy()
    code = np.unique(values, return_inverse=True)[1]
    order = np.argsort(sizes, kind="stable")
    ascending = sizes[order]
    found = []
    marked = np.zeros(int(code.max(initial=0)) + 1, bool)
    for place, i in enumerate(order):
        if not sizes[i]:
            continue
        # Alike sets have alike sizes.
        others = order[place + 1:np.searchsorted(ascending, ascending[place] * 100 // percent, side="right")]
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        marked[code[first[i]:first[i + 1]]] = True
        for j in others:
            if group[j] != group[i]:
                shared = np.count_nonzero(marked[code[first[j]:first[j + 1]]])
                if similar(shared, sizes[i], sizes[j], percent):
                    found.append((int(i), int(j)))
                    group[group == group[j]] = group[i]
        marked[code[first[i]:first[i + 1]]] = False
    return found


def _compare(shingle: int, percent: int):
    """Compare the texts of each tile; rows come sorted by tile."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in slices(batches):
            values, first = shingle_sets(batch.column("text"), shingle)
            columns = [batch.column(c).to_pylist() for c in ("tile", "doc_id", "label")]
            for row in zip(*columns, np.split(values, first[1:-1])):
                if held and held[0][0] != row[0]:
                    yield linked(held)
                    held = []
                held.append(row)
        if held:
            yield linked(held)

    def linked(rows: list[tuple]) -> pa.RecordBatch:
        _, ids, groups, sets = zip(*rows)
        first = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
        pairs = tile_links(np.concatenate(sets), first, np.array(groups), percent)
        return pa.record_batch([pa.array([ids[i] for i, _ in pairs], pa.int64()), pa.array([ids[j] for _, j in pairs], pa.int64())], ["a", "b"])
    return link


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, tile: int = TILE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked if they share ``percent`` in a hundred or more of
    their joint shingles; component_id is the smallest doc_id that links reach, and
    that document is the one kept.  Null and blank texts have no shingles and
    are linked with nothing.  Rows that repeat a doc_id are one document with
    several texts.  Rows without doc_id are linked with nothing, have no component and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = materialize(signatures(docs, shingle))
    some = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = materialize(some.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    copies = some.join(sets.select("set_id", F.col("doc_id").alias("b")), "set_id").select(F.col("doc_id").alias("a"), "b").where("a <> b")
    banded = sets.select("doc_id", "n", F.explode("bands").alias("band"))
    lead = (banded.groupBy("band").agg(F.min(F.struct("doc_id", "n")).alias("lead"), F.count("*").alias("members")).where("members > 1")
            .select("band", F.col("lead.doc_id").alias("lead"), F.col("lead.n").alias("lead_n")))
    shared = materialize(banded.join(lead, "band"))
    pairs = shared.where(f"doc_id <> lead AND 100 * least(n, lead_n) >= {percent} * greatest(n, lead_n)").select(
        F.col("doc_id").alias("a"), F.col("lead").alias("b")).distinct()
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b"))
    found = components(copies.union(both.select("a", "b", "a_text", "b_text").mapInArrow(_verify(shingle, percent), "a long, b long")))
    found = materialize(found)
    rest = materialize(_open_tiles(shared, found, tile))
    if not rest.isEmpty():
        placed = rest.join(texts, "doc_id").select("tile", "doc_id", "label", "text")
        more = (placed.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare(shingle, percent), "a long, b long"))
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = found.select(F.col("node").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id")
    return signed.join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _open_tiles(shared: DataFrame, found: DataFrame, tile: int) -> DataFrame:
    """(tile, doc_id, label) of the bands that hold documents of different groups; large ones are cut into pairs of slices."""
    label = F.coalesce("component", "doc_id").alias("label")
    members = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("band", "doc_id", "n", label)
    members = materialize(members)
    mixed = members.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.sum("n").alias("size"), F.count("*").alias("count"),
        F.expr("bit_xor(xxhash64(doc_id))").alias("who")).where("low <> high")
    # Bands with the same members are compared once.
    mixed = mixed.groupBy("who", "count", "size").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("size") / tile).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    keys = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("band", F.least(own, other), F.greatest(own, other)))
    return members.join(mixed, "band").select(F.explode(keys).alias("tile"), "doc_id", "label")
