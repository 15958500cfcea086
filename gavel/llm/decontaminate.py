"""Finding benchmark passages in training documents with a positional inverted index.

The index is sharded by document: each task stores the postings (word ->
positions) of the documents it holds, for the words that occur in the
benchmark.  A phrase is looked up in every shard by taking the postings of its
rarest words, shifting them by the words' places in the phrase, and
intersecting them with the shifted postings of the other words.  Documents are
never shuffled, and a passage that very many documents share costs each shard
only its own share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.llm.text import ALPHANUMERIC, hash_words, slices, split_words
from gavel.session import ship_package

WINDOW = 10  # words that a shared passage has at least
# Benchmark text that is sent to every task at once; a larger benchmark is searched in several passes.
BLOCK_CHARS = 8_000_000
# Candidate places that are compared at once in a task.
CANDIDATES = 1_000_000
SHARE = 0.9  # of a passage's words that a near match has

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("exact", T.ArrayType(T.StructType([
        T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("length", T.IntegerType())]))),
    T.StructField("near", T.ArrayType(T.StructType([
        T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("length", T.IntegerType())]))),
])


class Phrases(NamedTuple):
    """Windows of the benchmark items: word numbers (-1 fills short ones), lengths and item numbers."""

    vocabulary: np.ndarray
    windows: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: list


def phrases(item_ids: list, texts: list, window: int) -> Phrases:
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    vocabulary, number = np.unique(hash_words(words), return_inverse=True)
    rows, lengths, items = [], [], []
    for i in range(len(texts)):
        own = number[words.first[i]:words.first[i + 1]]
        size = min(window, len(own))
        if not size:
            continue
        own = np.lib.stride_tricks.sliding_window_view(own, size)
        rows.append(np.pad(own, ((0, 0), (0, window - size)), constant_values=-1))
        lengths.append(np.full(len(own), size))
        items.append(np.full(len(own), i))
    if not rows:
        return Phrases(vocabulary, np.zeros((0, window), int), np.zeros(0, int), np.zeros(0, int), item_ids)
    rows = np.unique(np.column_stack([np.concatenate(items), np.concatenate(lengths), np.concatenate(rows)]), axis=0)
    return Phrases(vocabulary, rows[:, 2:], rows[:, 1], rows[:, 0], item_ids)


def find_phrases(term: np.ndarray, text_of: np.ndarray, wanted: Phrases, share: float = SHARE) -> np.ndarray:
    """Places of the wanted windows, one row each: window number, first word, words, exact (1) or near (0).

    ``term`` has each word's number in the vocabulary or -1, ``text_of`` the text
    it belongs to.  A window is found from its two rarest words: a near match
    lacks one word at most, so it has at least one of them.  The postings of the
    others, adjusted by their offsets, must then lie where they belong or beside it.
    """
    known = np.flatnonzero(term >= 0)
    postings = known[np.argsort(term[known], kind="stable")]
    count = np.bincount(term[known], minlength=len(wanted.vocabulary) + 1)
    begin = np.concatenate([[0], np.cumsum(count)])
    width = wanted.windows.shape[1]
    rarity = np.where(wanted.windows < 0, np.iinfo(np.int64).max, count[wanted.windows])
    order = np.argsort(rarity, axis=1, kind="stable")
    numbers = np.arange(len(wanted.windows))
    spare = (wanted.length - 1 >= share * wanted.length).astype(int)  # words that a match may lack
    absent = (rarity == 0).sum(axis=1)
    window, offset = [], []
    for rank in range(min(2, width)):
        place = order[:, rank]
        use = (absent <= spare) & (rank <= spare) & (wanted.length > rank) & (rarity[numbers, place] > 0)
        window.append(numbers[use])
        offset.append(place[use])
    window, offset = np.concatenate(window), np.concatenate(offset)
    lists = wanted.windows[window, offset]
    sizes = count[lists]
    margin = width + 2
    around = np.pad(term, margin, constant_values=-2)
    texts = np.pad(text_of, margin, constant_values=-1)
    found = [np.zeros((0, 4), np.int64)]
    at, total = 0, np.concatenate([[0], np.cumsum(sizes)])
    while at < len(window):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + CANDIDATES, side="right")) - 1)
        own = np.repeat(np.arange(at, stop), sizes[at:stop])
        steps = np.arange(len(own)) - np.repeat(total[at:stop] - total[at], sizes[at:stop])
        number = window[own]
        start = postings[begin[lists[own]] + steps] - offset[own] + margin
        lacking = np.zeros(len(number), np.int64)
        for rank in range(width):  # rarest first, so that few places are left for common words
            place = order[number, rank]
            word = wanted.windows[number, place]
            here = start + place
            lacking += (word >= 0) & (around[here] != word) & (around[here - 1] != word) & (around[here + 1] != word)
            keep = lacking <= spare[number]
            number, start, lacking = number[keep], start[keep], lacking[keep]
        for i in range(0, len(number), CANDIDATES // 8):
            part = slice(i, i + CANDIDATES // 8)
            found.append(_verified(around, texts, wanted, number[part], start[part], spare))
        at = stop
    places = np.unique(np.concatenate(found), axis=0)
    places[:, 1] -= margin
    return places


def _verified(around: np.ndarray, texts: np.ndarray, wanted: Phrases, number: np.ndarray, start: np.ndarray,
              spare: np.ndarray) -> np.ndarray:
    """The matches that begin at or beside the given places.

    A near match is the window's first words and, moved by at most one place, its last ones.
    """
    pairs = np.unique(np.column_stack([np.tile(number, 3), np.concatenate([start - 1, start, start + 1])]), axis=0)
    pairs = pairs[pairs[:, 1] >= 1]
    number, start = pairs[:, 0], pairs[:, 1]
    words, n = wanted.windows[number], wanted.length[number]
    places = start[:, None] + np.arange(words.shape[1])
    filler = words < 0

    def same(moved: int) -> np.ndarray:
        at = np.minimum(places + moved, len(around) - 1)
        return (around[at] == words) & (texts[at] == texts[start][:, None])

    def last_words(moved: int) -> np.ndarray:
        return np.cumprod((same(moved) | filler)[:, ::-1], axis=1).sum(axis=1) - filler.sum(axis=1)

    first = np.cumprod(same(0) & ~filler, axis=1).sum(axis=1)
    replaced, missing, inserted = last_words(0), last_words(-1), last_words(1)
    part, may_lack = first < n, spare[number] > 0
    kinds = (
        (n, first == n, 1),
        (n, part & may_lack & (first > 0) & (replaced > 0) & (first + replaced == n - 1), 0),
        (n - 1, part & may_lack & (n > 1) & (missing < n) & (first + missing >= n - 1), 0),
        (n + 1, part & (first > 0) & (inserted > 0) & (inserted < n) & (first + inserted >= n), 0))
    found = []
    for size, fits, exact in kinds:
        last = np.minimum(start + size - 1, len(texts) - 1)
        fits = fits & (texts[start] >= 0) & (texts[start] == texts[last])
        found.append(np.column_stack([number[fits], start[fits], size[fits], np.full(fits.sum(), exact)]))
    return np.concatenate(found)


def _runs(text: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Join overlapping places of the same text and item into (text, item, start, length)."""
    order = np.lexsort((start, item, text))
    runs: list[list[int]] = []
    for t, i, s, n in zip(text[order].tolist(), item[order].tolist(), start[order].tolist(), length[order].tolist()):
        if runs and runs[-1][0] == t and runs[-1][1] == i and s <= runs[-1][2] + runs[-1][3]:
            runs[-1][3] = max(runs[-1][3], s + n - runs[-1][2])
        else:
            runs.append([t, i, s, n])
    return [tuple(r) for r in runs]


def searcher(wanted: Phrases, text_column: str, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    spans = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
    kind = pa.struct([("n_words", pa.int64()), ("exact", spans), ("near", spans)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            words = split_words(batch.column(text_column), ALPHANUMERIC, lower=True)
            texts = np.diff(words.first)
            hashes = hash_words(words)
            term = np.minimum(np.searchsorted(wanted.vocabulary, hashes), max(len(wanted.vocabulary) - 1, 0))
            if len(wanted.vocabulary):
                term = np.where(wanted.vocabulary[term] == hashes, term, -1)
            text_of = np.repeat(np.arange(len(texts)), texts)
            out = [{"n_words": int(n), "exact": [], "near": []} for n in texts]
            if len(term) and len(wanted.windows):
                places = find_phrases(term, text_of, wanted)
                for name, kind_of in (("exact", 1), ("near", 0)):
                    own, at, length, _ = places[places[:, 3] == kind_of].T
                    text = text_of[at]
                    for t, i, s, n in _runs(text, wanted.item[own], at - words.first[text], length):
                        out[t][name].append({"item_id": wanted.item_ids[i], "start": s, "length": n})
            if column in batch.schema.names:
                earlier = batch.column(column).to_pylist()
                for new, old in zip(out, earlier):
                    for name in ("exact", "near"):
                        new[name] = old[name] + new[name]
                batch = batch.drop_columns([column])
            yield batch.append_column(column, pa.array(out, kind))
    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text",
                      column: str = "benchmark_matches", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a struct ``column``: words of the text, and the benchmark passages found in it.

    Texts have A-Z lower-cased and are split into words of digits, letters and
    non-ASCII characters.  A passage is ``window`` consecutive words of a
    benchmark item (the whole item if it is shorter).  ``exact`` lists the runs
    of words covered by such passages per item; ``near`` those that have a
    passage's words in order but for one change: a word more in between or, where
    ``SHARE`` of the words are left, a word missing or replaced.  So a passage of
    fewer than 10 words must have all its words.

    A null or empty text has no words and no matches; items without words
    match nothing; repeated documents and items are each searched; an existing
    column named ``column`` is replaced.  Benchmark text beyond
    ``block_chars`` is searched in further passes over the documents.
    """
    ship_package(docs.sparkSession)
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item_text"))
             .where("item_text IS NOT NULL").distinct())
    total = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    blocks = max(1, -(-int(total) // block_chars))
    found = docs.drop(column)
    order = found.columns
    schema = T.StructType([*found.schema.fields, T.StructField(column, MATCHES)])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "item_text"), F.lit(blocks)) == block).collect()
        wanted = phrases([r["item_id"] for r in part], [r["item_text"] for r in part], window)
        found = found.mapInArrow(searcher(wanted, text_column, column), schema)
    return found.select(*order, column)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and from which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item
    ids, comma-joined), contaminated, n_near (runs of passages in which one
    word differs).  One row per input row.
    """
    found = benchmark_matches(docs.select("doc_id", "text"), benchmark, window)
    spans = F.col("benchmark_matches.exact")
    covered = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("s"), (s["start"] + s["length"]).alias("e")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(F.greatest(acc["end"], s["e"]).alias("end"),
                                (acc["n"] + F.greatest(s["e"] - F.greatest(acc["end"], s["s"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])
    items = F.array_sort(F.array_distinct(F.filter(F.transform(spans, lambda s: s["item_id"]), lambda i: i.isNotNull())))
    return (found.select("doc_id", F.col("benchmark_matches.n_words").alias("n_words"), covered.alias("n_hit"),
                         items.alias("items"), F.size("benchmark_matches.near").cast("long").alias("n_near"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "n_near"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no whole passage of the benchmark occurs, with their columns unchanged."""
    column = "benchmark_matches"
    while column in docs.columns:
        column += "_"
    return (benchmark_matches(docs, benchmark, window, column=column)
            .where(F.size(F.col(column)["exact"]) == 0).select(*docs.columns))
