"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive.

Scores are inner products of components rounded down to whole numbers.  Every
vector's angles to a few reference directions are stored with it.  Two vectors
that lie at angles x and y to one direction lie between |x - y| and x + y of each
other, which bounds their cosine and, times the lengths, their score.  Vectors
are compared in blocks of similar angles, and a block is scored only for those anchors
whose window of wanted scores its bounds reach.

Anchors and vectors meet in slices of bounded size, so no task and no
broadcast holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.plans.common import materialize
from gavel.session import ship_package

SCALE = 256  # a component x counts as floor(SCALE * x)
REFERENCES = 16  # vectors whose directions the angles are measured to, chosen by hash
BLOCK = 256  # vectors that share bounds
SLICE, ANCHORS = 8192, 16384  # vectors and anchors that meet in one task
SLACK = 1e-5  # radians by which every bound is widened, far above the rounding of stored angles
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def matrix(lists: pa.Array) -> np.ndarray:
    """The lists as rows; shorter ones are followed by zeros."""
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    values = lists.flatten().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), values.dtype)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values
    return out


def angles_to(units: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of every row to every direction; a right angle where either has no length."""
    shared = min(units.shape[1], directions.shape[1])
    lengths = np.linalg.norm(units, axis=1)[:, None] * np.linalg.norm(directions, axis=1)
    cosine = np.divide(units[:, :shared] @ directions[:, :shared].T, lengths, out=np.zeros_like(lengths), where=lengths > 0)
    return np.arccos(np.clip(cosine, -1, 1))


def measured(vectors: DataFrame, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """(id, label, units, length, angles) of all usable vectors; units are the rounded components."""
    ship_package(vectors.sparkSession)
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                            F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~unusable)
    chosen = usable.orderBy(F.xxhash64("id"), "id", "label", "vector").select("vector").limit(REFERENCES).collect()
    directions = matrix(pa.array([r.vector for r in chosen], pa.list_(pa.float64())))

    def measure(batches):
        for batch in batches:
            units = np.floor(matrix(batch.column("vector")) * SCALE)
            length = np.linalg.norm(units, axis=1)
            fits = length < 2.0 ** 31
            angles = angles_to(units, directions)[fits].astype(np.float32)
            kept = batch.filter(pa.array(fits))
            sizes = np.diff(kept.column("vector").offsets.to_numpy())
            inside = np.arange(units.shape[1]) < sizes[:, None]
            lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), units[fits][inside].astype(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, angles.size + 1, max(angles.shape[1], 1), dtype=np.int32), angles.ravel())]
            yield pa.record_batch([kept.column("id"), kept.column("label"), lists[0], pa.array(length[fits]), lists[1]],
                                  ["id", "label", "units", "length", "angles"])
    return usable.mapInArrow(measure, "id long, label long, units array<long>, length double, angles array<float>")


def one_per_id(rows: pa.Table) -> pa.Table:
    """Rows without repeated ids: the one with the smallest label stays, then the one with the smallest components."""
    rows = rows.combine_chunks()
    ids = rows.column("id").to_numpy()
    if len(np.unique(ids)) == len(ids):
        return rows
    units = matrix(rows.column("units").combine_chunks())
    order = np.lexsort([*units.T[::-1], rows.column("label").to_numpy(), ids])
    return rows.take(pa.array(order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]))


def score_bounds(angles: np.ndarray, length: np.ndarray, near: np.ndarray, far: np.ndarray, shortest: float, longest: float
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that anchors can have with vectors at angles ``near`` to ``far`` from the directions."""
    low = np.maximum(np.maximum(near - angles, angles - far).max(axis=1, initial=0) - SLACK, 0)
    high = np.minimum(np.minimum(angles + far, 2 * np.pi - angles - near).min(axis=1, initial=np.pi) + SLACK, np.pi)
    most, least = np.cos(low), np.cos(high)
    room = 1e-9 * length * longest + 1e-9
    return (length * np.where(least < 0, longest, shortest) * least - room,
            length * np.where(most < 0, shortest, longest) * most + room)


def best_of(query: np.ndarray, score: np.ndarray, found: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` rows of each query with the highest score, ties by the smaller id."""
    order = np.lexsort((found, -score, query))
    query = query[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
    order = order[rank < count]
    return query[rank < count], score[order], found[order]


def _search(same_label: bool, count: int):
    """For each window of each anchor the best rows of the slice whose score lies in it."""
    step = BLOCK

    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        names = ["anchor", "tag", "found", "score"]
        if not len(anchors) or not len(vectors):
            return pa.table([pa.array([], pa.int64())] * 4, names)
        (a, v) = ({c: t.column(c).combine_chunks() for c in t.column_names} for t in map(one_per_id, (anchors, vectors)))
        ids, labels = v["id"].to_numpy(), v["label"].to_numpy()
        a_ids, a_labels, a_length, length = a["id"].to_numpy(), a["label"].to_numpy(), a["length"].to_numpy(), v["length"].to_numpy()
        a_angles, angles = matrix(a["angles"]).astype(float), matrix(v["angles"]).astype(float)
        a_units, units = matrix(a["units"]), matrix(v["units"])
        wide = min(a_units.shape[1], units.shape[1])
        size = a_length.max() * length.max()
        kind = np.float32 if size < 1 << 24 else np.float64 if size < 1 << 53 else np.int64  # all exact
        a_units, units = a_units[:, :wide].astype(kind), units[:, :wide].astype(kind)
        tags, high, floor = matrix(a["tags"]), matrix(a["highs"]), matrix(a["lows"])
        windows = tags.shape[1]
        missing = np.arange(windows) >= np.diff(a["tags"].offsets.to_numpy())[:, None]
        floor[missing], high[missing] = 1, 0
        order = np.lexsort((angles.min(axis=1, initial=np.pi), angles.argmin(axis=1)))
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        waiting: list[tuple] = []

        def merge():
            nonlocal best
            best = best_of(*map(np.concatenate, zip(best, *waiting)), count)
            waiting.clear()
            last = np.flatnonzero(np.diff(best[0], append=-1))
            full = last[np.diff(last, prepend=-1) == count]
            floor.reshape(-1)[best[0][full]] = best[1][full]
        for start in range(0, len(order), step):
            block = order[start:start + step]
            least, most = score_bounds(a_angles, a_length, angles[block].min(axis=0), angles[block].max(axis=0), length[block].min(), length[block].max())
            active = np.flatnonzero(((most[:, None] >= floor) & (least[:, None] <= high)).any(axis=1))
            if not len(active):
                continue
            scores = a_units[active] @ units[block].T
            alike = a_labels[active, None] == labels[block]
            fits = alike & (a_ids[active, None] != ids[block]) if same_label else ~alike
            for w in range(windows):
                i, j = np.nonzero(fits & (scores >= floor[active, w, None]) & (scores <= high[active, w, None]))
                waiting.append((active[i] * windows + w, scores[i, j].astype(np.int64), ids[block][j]))
            if sum(len(x[0]) for x in waiting) > len(best[0]) + 100_000:
                merge()
        if waiting:
            merge()
        return pa.table([a_ids[best[0] // windows], tags.reshape(-1)[best[0]], best[2], best[1]], names)
    return search


def search(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(anchor, tag, found, score, rank): for each window of each anchor the ``count`` best rows with a score in it.

    ``anchors`` are rows with the arrays tags, lows and highs, one entry for a
    window.  Rows and anchors are dealt into slices by id, and every pair of slices meets once.
    """
    slices = max(-(-rows.count() // SLICE), 1)
    groups = max(-(-anchors.count() // ANCHORS), 1)

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    met = (dealt(anchors, "g", groups, "s", slices).groupBy("g", "s")
           .cogroup(dealt(rows, "s", slices, "g", groups).groupBy("g", "s"))
           .applyInArrow(_search(same_label, count), "anchor long, tag long, found long, score long"))
    order = Window.partitionBy("anchor", "tag").orderBy(F.desc("score"), "found")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``anchor`` holds.

    An anchor's positives are the other rows of its label with the highest
    scores.  Each gets the best rows of other labels that score at most as high as it and at
    least ``least_percent`` in a hundred of that.  Ties go to the smaller id.

    Rows without id, label or vector and vectors with a null or non-finite
    component take no part, nor do those too long for scores of 64 bits.
    Vectors of unequal size are compared as if zeros followed the shorter one.
    Of rows that repeat an id, the one with the smallest label and components counts.
    """
    names = {"id": id_column, "label": label_column, "vector": vector_column}
    rows = materialize(measured(vectors, *names.values()))
    chosen = vectors.where(anchor).select(F.col(id_column).cast("long").alias("id")).distinct()
    anchors = materialize(rows.join(chosen, "id", "left_semi"))

    def single(value: int) -> Column:
        return F.array(F.lit(value).cast("long"))
    first = anchors.withColumns({"tags": single(0), "lows": single(LEAST), "highs": single(MOST)})
    found = materialize(search(rows, first, True, positives).select("anchor", F.col("found").alias("positive"), F.col("score").alias("high")))
    low = F.ceil(F.col("high").cast("decimal(20,0)") * least_percent / 100).cast("long")
    # At most ``positives`` entries for each anchor.
    windows = found.groupBy("anchor").agg(F.collect_list(F.struct("positive", low.alias("low"), "high")).alias("w")).select(
        F.col("anchor").alias("id"), F.col("w.positive").alias("tags"), F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    hard = search(rows, materialize(anchors.join(windows, "id")), False, negatives)
    return hard.join(found.withColumnRenamed("positive", "tag"), ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
