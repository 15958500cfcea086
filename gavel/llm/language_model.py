"""How likely each text is under a language model learned from the corpus itself.

The model predicts a word's class from the words before it, then the word
within its class.  Very frequent words are classes of their own, the others
share a class by their last letters.  The class is predicted by a
maximum-entropy model: a softmax over the summed weights of hashed features of
the history (the class before, the pair of classes before, and the class two back,
skipping one).  Its gradient is summed over all histories by Spark tasks.

That probability is then refined by the words themselves: by how often the word
followed the one two back, the one before, and the two before.  These phrases
are counted over all training texts in a table that grows with them.  It is dealt
into buckets by hash; groups of texts send their phrases to the buckets, packed,
and get the counts back.  Rare words have buckets of their own, where they are told
apart by their full 64-bit hash, so their counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import ALPHANUMERIC, NOT_SPACE, Words, hash_words, mix, slices, split_words
from gavel.plans.common import materialize
from gavel.session import ship_package

SINGLES = 64  # classes of one frequent word each; class 0 is the end of a text
CLASSES = 128
FREQUENT = 65_536  # words whose counts every task gets; all others are joined
ROWS = 4_096  # hashed features, each with a weight for every class
STEPS = 16  # gradient updates
PARTS = 8  # tasks that share the histories; each returns one sum of gradients
PRIOR = 5.0  # pull of each weight towards 0, in tokens
DISCOUNT = 0.5  # taken from each seen word's count for the unseen words of its class
GROUP = 1_000_000  # tokens whose phrases are looked up together
BUCKET = 4_000_000  # training tokens for each bucket of one kind of phrase
WORD_SHARE = 2  # buckets of one kind of phrase for each bucket of rare words
LEAST_BUCKETS = 32
#: How often a context must be seen until its own counts weigh as much as the rest: one word skipped, one before, two before.
TRUST = (2000.0, 500.0, 50.0)
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text


class Model(NamedTuple):
    """What scoring needs; its size doesn't depend on the corpus."""

    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray  # their classes
    class_tokens: np.ndarray
    unseen: np.ndarray  # log10 probability, within each class, of a word that training doesn't have
    table: np.ndarray  # log10 probability of each class after each pair of classes


def tails(words: Words) -> np.ndarray:
    """A class from SINGLES up for each word, by its last two letters (before a final sign)."""
    last = words.end - 1
    sign = ~ALPHANUMERIC[words.data[last]] & (last > words.start)
    last = last - sign
    ends = words.data[last].astype(np.uint64) * np.uint64(256) + words.data[np.maximum(last - 1, words.start)]
    return (SINGLES + mix(ends) % np.uint64(CLASSES - SINGLES)).astype(np.int64)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and tail class of every token, with an end after each text's words, and each text's first token."""
    words = split_words(column, NOT_SPACE, lower=True)
    at = words.first[1:]
    return (np.insert(hash_words(words), at, END), np.insert(tails(words), at, 0),
            words.first + np.arange(len(words.first)))


def look_up(hashes: np.ndarray, tail: np.ndarray, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the frequent words (or -1), and its class."""
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    place = np.where(words[place] == hashes, place, -1)
    return place, np.where(place >= 0, classes[place], tail)


def histories(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token the cell (class two back, class before, own class); texts begin after ends."""
    before, back = np.zeros_like(classes), np.zeros_like(classes)
    before[1:], back[2:] = classes[:-1], classes[:-2]
    before[first[:-1]] = 0
    back[first[:-1]] = 0
    second = first[:-1] + 1
    back[second[second < first[1:]]] = 0
    return (back * CLASSES + before) * CLASSES + classes


def earlier(values: np.ndarray, first: np.ndarray, back: int, *begin) -> np.ndarray:
    """For each token the value ``back`` tokens before it; ``begin`` stands before each text's first, second, ... token."""
    out = np.empty_like(values)
    out[back:] = values[:-back]
    for i in range(back):
        at = first[:-1] + i
        out[at[at < first[1:]]] = begin[i]
    return out


def phrases(hashes: np.ndarray, first: np.ndarray, buckets: int) -> Iterator[np.ndarray]:
    """Three kinds of features of actual words: every token with the word before, with the two before, and with the one two back.

    A feature is its bucket (upper half) and 32 bits in it, so the table grows with the buckets.
    """
    before, back = earlier(hashes, first, 1, END), earlier(hashes, first, 2, ~END, END)
    one = mix(before * np.uint64(3) + hashes)
    half = np.uint64(32)
    for kind in range(3):
        k = one if not kind else mix(one + back * np.uint64(5)) if kind == 1 else mix(back * np.uint64(7) + hashes)
        yield (k >> half) % np.uint64(buckets) << half | k & np.uint64(0xFFFFFFFF)


def word_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each rare word; it rises with the hash."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a sorted array, and where each begins."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new], np.flatnonzero(new)


def pack(values: np.ndarray, width: int = 4) -> bytes:
    """Numbers of ``width`` bytes compressed: all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, width: int = 4) -> np.ndarray:
    size = int.from_bytes(packed[:4], "little")
    planes = np.frombuffer(pa.decompress(packed[4:], width * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(f"<u{width}").ravel()


def counted(values: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how many of each are learned from."""
    order = np.argsort(values)
    different, starts = runs(values[order])
    return different, np.add.reduceat(learned[order], starts, dtype=np.int64) if len(starts) else starts


def spread(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """To each value what was found for it; ``found`` has an entry for each different value in order."""
    order = np.argsort(values)
    out = np.empty(len(values))
    out[order] = np.repeat(found, np.diff(runs(values[order])[1], append=len(values)))
    return out


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, tail, n) of all texts: each distinct token's hash, tail class and count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, tail, _ = tokens(batch.column("text"))
            words, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(tail[at].astype(np.int32)), pa.array(n)],
                                  ["word", "tail", "n"])
    return (texts.select("text").mapInArrow(count, "word long, tail int, n long")
            .groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n")))


def history_counts(texts: DataFrame, words: np.ndarray, classes: np.ndarray) -> DataFrame:
    """(cell, n): how often each class follows each pair of classes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in slices(batches):
            hashes, tail, first = tokens(batch.column("text"))
            total += np.bincount(histories(look_up(hashes, tail, words, classes)[1], first), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(total[some])], ["cell", "n"])
    return texts.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def features(pair: np.ndarray) -> np.ndarray:
    """Weight rows of each history: one for all, the class before, the skipped one, and the pair."""
    back, before = pair // CLASSES, pair % CLASSES
    hashed = mix(pair.astype(np.uint64) + np.uint64(1)) % np.uint64(ROWS - 2 * CLASSES - 1)
    return np.stack([np.zeros_like(pair), 1 + before, 1 + CLASSES + back, 1 + 2 * CLASSES + hashed.astype(np.int64)])


def log_softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows].sum(axis=0)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def train(cells: DataFrame) -> np.ndarray:
    """Weights (ROWS x CLASSES) fitted by gradient updates that tasks sum over their share of the histories."""
    grouped = materialize(cells.groupBy(F.expr(f"cell div {CLASSES}").cast("int").alias("pair")).agg(
        F.collect_list(F.pmod("cell", F.lit(CLASSES))).alias("classes"), F.collect_list("n").alias("counts")).coalesce(PARTS))
    weights = np.zeros((ROWS, CLASSES), np.float32)

    def gradient(current):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, expected = np.zeros((ROWS, CLASSES)), np.zeros((ROWS, CLASSES))
            for batch in batches:
                pair = batch.column("pair").to_numpy().astype(np.int64)
                classes, sizes = batch.column("classes"), np.diff(batch.column("classes").offsets.to_numpy())
                counts = np.zeros((len(pair), CLASSES))
                counts[np.repeat(np.arange(len(pair)), sizes), classes.flatten().to_numpy()] = batch.column("counts").flatten().to_numpy()
                rows = features(pair)
                model = np.exp(log_softmax(current.value, rows)) * counts.sum(axis=1, keepdims=True)
                for own in rows:
                    np.add.at(seen, own, counts)
                    np.add.at(expected, own, model)
            used = np.flatnonzero(seen.any(axis=1))
            yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(list(seen[used])), pa.array(list(expected[used]))],
                                  ["row", "seen", "expected"])
        return add

    spark = cells.sparkSession
    for _ in range(STEPS):
        current = spark.sparkContext.broadcast(weights)
        sums = grouped.mapInArrow(gradient(current), "row int, seen array<double>, expected array<double>").toArrow()
        seen, expected = np.zeros((ROWS, CLASSES)), np.zeros((ROWS, CLASSES))
        rows = sums.column("row").to_numpy()
        for name, total in (("seen", seen), ("expected", expected)):
            values = sums.column(name).combine_chunks()
            np.add.at(total, rows, values.flatten().to_numpy().reshape(-1, CLASSES))
        # The gradient of the log-likelihood is seen - expected, less the prior's pull; each step is scaled by its curvature.
        slope = (seen - expected - PRIOR * weights) / (expected + PRIOR)
        weights = weights + (np.clip(slope, -0.9, 3.0) / 3).astype(np.float32)
        current.unpersist()
    return weights


def scored(docs: DataFrame, held_out_rest: int = 2, folds: int = 7) -> DataFrame:
    """Every document's log10 probability under the model, and under word counts alone.

    The model learns from the documents whose crc32(doc_id) modulo ``folds`` is
    not ``held_out_rest``.  Returns doc_id, held_out, n_tokens (words and one end),
    n_known (seen in training), train_tokens, base_score (add-one word counts)
    and score.  As in the word counts, all unseen words (of a class) are one word
    to the model; its probability is what the discount took from the seen ones.  Null and empty texts are their end alone;
    repeated rows are scored and learned from each time; without any training
    document the scores are null.
    """
    ship_package(docs.sparkSession)
    rest = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (rest == held_out_rest).alias("held_out"))
    training = docs.where("NOT held_out")
    vocabulary = materialize(word_counts(training))
    n, v = vocabulary.agg(F.sum("n"), F.count("*")).first()
    if not n:
        empty = ", ".join(f"cast(null AS {kind}) AS {name}" for name, kind in (
            ("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")))
        return docs.selectExpr("doc_id", "held_out", *empty.split(", "))
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    words, counts = top["word"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]
    rank = np.empty(len(order), np.int64)
    rank[:] = np.arange(len(top))[order]
    classes = np.where(rank < SINGLES - 1, rank + 1, top["tail"].to_numpy()[order])
    classes[words == END] = 0
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for tail, total, distinct in vocabulary.groupBy("tail").agg(F.sum("n"), F.count("*")).collect():  # one row for each class
        class_tokens[tail], class_words[tail] = total, distinct
    own = classes < SINGLES
    np.subtract.at(class_tokens, top["tail"].to_numpy()[order][own], counts[own])
    np.subtract.at(class_words, top["tail"].to_numpy()[order][own], 1)
    class_tokens = np.maximum(class_tokens, 1.0)
    unseen = np.log10(DISCOUNT * np.maximum(class_words, 1.0) / class_tokens)

    weights = train(history_counts(training, words, classes))
    table = (log_softmax(weights, features(np.arange(CLASSES ** 2))) / math.log(10)).astype(np.float32).ravel()
    model = docs.sparkSession.sparkContext.broadcast(Model(words, counts, classes, class_tokens, unseen, table))
    groups, buckets = int(n) // GROUP + 1, max(LEAST_BUCKETS, int(n) // BUCKET + 1)
    texts, known, rare_buckets = int(counts[words == END][0]), int(v), buckets // WORD_SHARE

    def ask(group: pa.Table) -> pa.Table:
        """The group's phrases and rare words by bucket, each with its count in the group's training texts."""
        m = model.value
        hashes, _, first = tokens(group.column("text").combine_chunks())
        rare = look_up(hashes, hashes, m.words, m.words)[0] < 0
        learned = np.repeat(~group.column("held_out").to_numpy(), np.diff(first))
        rows = []
        for kind, values in enumerate(phrases(hashes, first, buckets)):
            keys, n = counted(values, learned)
            cut = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
            low = keys.astype(np.uint32)
            rows += [(kind * buckets + b, pack(np.diff(low[cut[b]:cut[b + 1]], prepend=np.uint32(0))), pack(n[cut[b]:cut[b + 1]]))
                     for b in np.flatnonzero(np.diff(cut))]
        keys, n = counted(hashes[rare], learned[rare])
        cut = np.searchsorted(word_buckets(keys, rare_buckets), np.arange(rare_buckets + 1))
        rows += [(3 * buckets + b, pack(np.diff(keys[cut[b]:cut[b + 1]], prepend=np.uint64(0)), 8), pack(n[cut[b]:cut[b + 1]]))
                 for b in np.flatnonzero(np.diff(cut))]
        bucket, packed, n = zip(*rows)
        return pa.table({"part": pa.array(np.full(len(rows), group.column("part")[0].as_py(), np.int32)),
                         "bucket": pa.array(bucket, pa.int32()), "keys": pa.array(packed, pa.binary()), "n": pa.array(n, pa.binary())})

    def answer(bucket: pa.Table) -> pa.Table:
        """For each group's phrases, or rare words, in the bucket their counts in all groups."""
        width = 4 if bucket.column("bucket")[0].as_py() < 3 * buckets else 8
        keys = [np.cumsum(unpack(k, width), dtype=f"u{width}") for k in bucket.column("keys").to_pylist()]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        _, starts = runs(keys[order])
        n = np.concatenate([unpack(x) for x in bucket.column("n").to_pylist()])[order]
        total = np.empty(len(keys), np.uint32)
        total[order] = np.repeat(np.add.reduceat(n, starts, dtype=np.int64), np.diff(starts, append=len(keys)))
        return pa.table({"part": bucket.column("part"), "bucket": bucket.column("bucket"),
                         "n": pa.array([pack(x) for x in np.split(total, ends)], pa.binary())})

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        m = model.value
        hashes, tail, first = tokens(group.column("text").combine_chunks())
        place, own = look_up(hashes, tail, m.words, m.classes)
        answers = answers.sort_by("bucket")
        packed, kinds = answers.column("n").to_pylist(), np.searchsorted(answers.column("bucket").to_numpy(), np.arange(5) * buckets)

        def found(kind: int) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.uint32), *map(unpack, packed[kinds[kind]:kinds[kind + 1]])])
        one, two, skip = (spread(values, found(kind)) for kind, values in enumerate(phrases(hashes, first, buckets)))
        rare = spread(hashes[place < 0], found(3))
        count = m.counts[place].astype(float)
        count[place < 0] = rare
        inside = np.where(count > 0, np.log10(np.maximum(count - DISCOUNT, DISCOUNT) / m.class_tokens[own]), m.unseen[own])
        chance = 10.0 ** (m.table[histories(own, first)] + np.where(own < SINGLES, 0.0, inside))
        for seen, context, trust in ((skip, earlier(count, first, 2, texts, texts), TRUST[0]),
                                     (one, earlier(count, first, 1, texts, texts), TRUST[1]),
                                     (two, earlier(one, first, 1, texts, texts), TRUST[2])):
            chance = (np.minimum(seen, context) + trust * chance) / (context + trust)
        add = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
        n_tokens = np.diff(first)
        return pa.table({
            "doc_id": group.column("doc_id"), "held_out": group.column("held_out"), "n_tokens": pa.array(n_tokens),
            "n_known": add((count > 0).astype(np.int64)), "train_tokens": pa.array(np.full(len(n_tokens), total_tokens)),
            "base_score": pa.array(np.add.reduceat(np.log10(count + 1.0), first[:-1]) - n_tokens * math.log10(total_tokens + known + 1)),
            "score": add(np.log10(chance))})

    total_tokens = int(n)
    parted = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))
    answers = (parted.groupBy("part").applyInArrow(ask, "part int, bucket int, keys binary, n binary")
               .groupBy("bucket").applyInArrow(answer, "part int, bucket int, n binary"))
    return parted.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
