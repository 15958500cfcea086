"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text is cut into groups, and the tokens of a group belong together.
The shorter list of ends is looked up in the longer one by galloping: steps that
double until the value is enclosed, then a binary search in between.

How often two ids are linked in the corpus tells which id of the second
vocabulary stands for an id of the first.  Texts are handled in slices, each of
which asks for the corpus counts of its different pairs once, so what is
exchanged grows with the corpus and not with the number of links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.text import slices, utf8
from gavel.llm.token_files import Encoder
from gavel.session import new_run_dir, ship_package

GROUPS = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
SLICE_TOKENS = 1_000_000  # tokens whose links a task holds at once, at least one text
LINKS = 4_000_000  # links expanded at once
REMEMBERED = 150_000  # pieces of text whose ids a worker keeps from one slice to the next
NO_IDS = np.zeros(0, np.int32)


class ByteTokens:
    """A byte-level BPE tokenizer: ids of texts and the bytes of each id."""

    def __init__(self, tokenizer_json: str) -> None:
        self.encoder = Encoder(tokenizer_json)
        self.encoder.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        from tokenizers import pre_tokenizers

        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Characters that together use every byte that UTF-8 has.
        shown = [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]
        byte = {letter: value for c in map(chr, shown) for letter, value in zip(letters.pre_tokenize_str(c)[0][0], c.encode())}
        names = {i: token for token, i in self.encoder.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.bytes = pa.array([bytes(byte.get(x, 0) for x in names.get(i, "")) for i in range(max(names) + 1)], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.encoder) > REMEMBERED:
            self.encoder.clear()
        ids = self.encoder.encode(texts, 0)
        ends = ids.offsets.to_numpy()
        return np.delete(ids.values.to_numpy(), ends[1:] - 1), ends - np.arange(len(ends))


class PieceTokens:
    """A sentence-piece BPE tokenizer that puts a space before each text.

    No piece of its vocabulary has a space after another character, so a text's
    ids are those of its words, each with the spaces before it, and each
    different word of a batch is encoded once.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        count, space = self.pieces.get_piece_size(), "▁"
        self.bytes = pa.array([bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(space, " ").encode()
                               for i, p in enumerate(map(self.pieces.id_to_piece, range(count)))], pa.large_binary())
        self.space = self.pieces.piece_to_id(space)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that start with the space, and the number of each text's first id."""
        data, ends = utf8(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        cut[ends] = True
        edges = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = self.pieces.encode([w[1:] for w in different], num_threads=1)
        found = [ids or [self.space] for ids in found]  # a space at the end stands alone
        ids = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, found)]), np.fromiter(chain.from_iterable(found), np.int32))
        taken = ids.take(words.indices)
        return taken.values.to_numpy(), taken.offsets.to_numpy()[np.searchsorted(edges, ends)]


@lru_cache(maxsize=1)
def tokenizers(byte_model: str, piece_model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """One pair of tokenizers for all tasks of a worker process."""
    return ByteTokens(byte_model), PieceTokens(piece_model)


def spell(ids: np.ndarray, spelling: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the tokens on end, and each token's offsets in them."""
    if not len(ids):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    spelled = spelling.take(pa.array(ids))
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[:len(ids) + 1]
    return np.frombuffer(spelled.buffers()[2], np.uint8)[:ends[-1]], ends


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short`` the first position of ``long`` that isn't below it; both ascend, and long ends no earlier.

    Every 32nd value is looked up first.  Each value starts where an even spread
    between those would put it, moves away in steps that double until it is
    enclosed, and ends with a binary search.
    """
    coarse = gallop(short[::32], long) if len(short) > 32 else [0]
    at = np.interp(np.arange(len(short)), np.arange(0, len(short), 32), coarse).astype(int)
    low, high = at - 1, at  # the answer lies in (low, high]
    open_up = np.flatnonzero(long[at] < short)
    open_down = np.flatnonzero((low >= 0) & (long[low] >= short))
    step = 1
    while len(open_up):
        low[open_up] = high[open_up]
        high[open_up] = np.minimum(high[open_up] + step, len(long) - 1)
        open_up = open_up[long[high[open_up]] < short[open_up]]
        step *= 2
    step = 1
    while len(open_down):
        high[open_down] = low[open_down]
        low[open_down] = np.maximum(low[open_down] - step, -1)
        open_down = open_down[(low[open_down] >= 0) & (long[low[open_down]] >= short[open_down])]
        step *= 2
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = long[middle] < short[active]
        low[active[below]] = middle[below]
        high[active[~below]] = middle[~below]
        active = active[high[active] - low[active] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both have."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found = gallop(a, b)
    same = np.flatnonzero(b[found] == a)
    return same, found[same]


def align(texts: pa.Array, a: ByteTokens, b: PieceTokens) -> list[pa.Array]:
    """The four columns of GROUPS for a batch of texts."""
    blank = pc.equal(pc.fill_null(texts, ""), "")
    spaced = pc.if_else(blank, "", pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
    data, edges = utf8(spaced)
    coded = []
    good = np.ones(len(texts), bool)
    for tokens in (a, b):
        ids, first = tokens.encode(spaced)
        joined, ends = spell(ids, tokens.bytes)
        if not np.array_equal(joined, data):
            spans = ends[first]
            for i in np.flatnonzero(good):
                good[i] = np.array_equal(joined[spans[i]:spans[i + 1]], data[edges[i]:edges[i + 1]])
        coded.append((ids, first, np.diff(ends)))
    sides = []
    for ids, first, lengths in coded:
        stay = np.repeat(good, np.diff(first))
        sides.append((ids[stay], np.concatenate([[0], np.cumsum(np.diff(first) * good)]), np.cumsum(lengths[stay])))
    (a_ids, a_first, a_ends), (b_ids, b_first, b_ends) = sides
    at_a, at_b = common_ends(a_ends, b_ends) if len(a_ends) else (a_ends, b_ends)
    groups = np.searchsorted(at_a, a_first)
    lists = [(a_first, a_ids), (b_first, b_ids), (groups, np.diff(at_a, prepend=-1)), (groups, np.diff(at_b, prepend=-1))]
    return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32))) for first, values in lists]


def _chosen(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def _cut(docs: DataFrame, byte_model_file: str, piece_model_file: str):
    """Step that turns batches of documents into batches of GROUPS."""
    ship_package(docs.sparkSession)
    with open(byte_model_file, encoding="utf-8") as f, open(piece_model_file, "rb") as g:
        models = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("doc_id"), *align(batch.column("text"), *tokenizers(*models.value))],
                                  ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])
    return cut


def aligned(docs: DataFrame, byte_model_file: str, piece_model_file: str) -> DataFrame:
    """(doc_id, a_ids, b_ids, a_sizes, b_sizes): both tokenizers' ids of every document and the sizes of its groups.

    Group k holds the next a_sizes[k] ids of the byte-level tokenizer and the
    next b_sizes[k] ids of the sentence-piece tokenizer.  Each text is read
    with a space before it.  Null and empty texts have no tokens, nor do texts
    whose tokens don't spell them exactly.  Rows keep their own result if they
    repeat or lack a doc_id.
    """
    return _chosen(docs).mapInArrow(_cut(docs, byte_model_file, piece_model_file), f"doc_id long, {GROUPS}")


def expand(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, owner: np.ndarray) -> Iterator[tuple]:
    """(owner, pair, times) of the links of all groups, a bounded number at once; pair is a's id * 2^32 + b's."""
    links = a_sizes * b_sizes
    a_start, b_start, before = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes, np.cumsum(links) - links
    for k in np.flatnonzero(links > LINKS):  # a long stretch without a common end
        x, m = np.unique(a[a_start[k]:a_start[k] + a_sizes[k]], return_counts=True)
        y, n = np.unique(b[b_start[k]:b_start[k] + b_sizes[k]], return_counts=True)
        for i, times in zip(x, m):
            yield np.full(len(y), owner[k]), (int(i) << 32) + y, times * n
    usual = np.flatnonzero(links <= LINKS)
    for part in np.split(usual, np.searchsorted(before[usual], np.arange(LINKS, before[-1] + 1, LINKS))) if len(links) else []:
        n = links[part]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        k = np.repeat(part, n)
        pair = (a[a_start[k] + inside // b_sizes[k]] << 32) + b[b_start[k] + inside % b_sizes[k]]
        yield owner[k], pair, np.ones(len(k), np.int64)


def count_links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, owner: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All different pairs; then for each owner and pair of it: the owner, the pair's position and its number of links."""
    found = list(expand(a, b, a_sizes, b_sizes, owner))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    text, pair, times = (np.concatenate(x) for x in zip(*found))
    coded = pa.array(pair).dictionary_encode()
    key = text * len(coded.dictionary) + coded.indices.to_numpy()
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    owner, position = np.divmod(key[first], max(len(coded.dictionary), 1))
    return coded.dictionary.to_numpy(), owner, position, np.add.reduceat(times[order], first) if len(first) else first


@lru_cache(maxsize=2)
def labels(size: int) -> pa.Array:
    """Ids as text with the sign after them: id 4 * i + k is i followed by the k-th of the signs."""
    return pa.array([f"{i}{sign}" for i in range(size) for sign in ",|,;"], pa.large_string())


def digests(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, groups: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; '' for a text without groups."""
    if not len(a):
        return [""] * (len(groups) - 1)
    a_stop, b_stop = np.cumsum(a_sizes), np.cumsum(b_sizes)
    sign_a, sign_b = a * 4, b * 4 + 2
    sign_a[a_stop - 1] += 1
    sign_b[b_stop - 1] += 1
    line = np.empty(len(a) + len(b), np.int64)
    line[np.arange(len(a)) + np.repeat(b_stop - b_sizes, a_sizes)] = sign_a
    line[np.arange(len(b)) + np.repeat(a_stop, b_sizes)] = sign_b
    size = 1 << int(max(a.max(), b.max())).bit_length()
    written = labels(size).take(pa.array(line))
    data = memoryview(written.buffers()[2])
    ends = np.frombuffer(written.buffers()[1], np.int64)[np.concatenate([[0], a_stop + b_stop])[groups]].tolist()
    return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = batch.column("a_ids").offsets.to_numpy()[1:].astype(np.int64) + batch.column("b_ids").offsets.to_numpy()[1:]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def _links(size: int, cut):
    """Step from batches of documents to the links of their groups, slice by slice."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of texts with their pairs by position, and after each slice one row with its different pairs."""
        names = ["slice", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "positions", "times", "pairs", "texts"]
        for number, batch in enumerate(_slices(cut(batches), size)):
            n = batch.num_rows
            lists = [batch.column(c) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes")]
            a, b, a_sizes, b_sizes = (x.flatten().to_numpy().astype(np.int64) for x in lists)
            counts = [np.diff(x.offsets.to_numpy()).astype(np.int64) for x in lists]
            groups = np.concatenate([[0], np.cumsum(counts[2])])
            owner = np.repeat(np.arange(n), counts[2])
            pairs, text, position, times = count_links(a, b, a_sizes, b_sizes, owner)
            first = pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32))
            links = np.concatenate([[0], np.cumsum(a_sizes * b_sizes)])[groups]
            code = (TaskContext.get().partitionId() << 32) + number
            columns = [np.full(n, code), batch.column("doc_id"), counts[0], counts[1], counts[2], np.diff(links),
                       digests(a, b, a_sizes, b_sizes, groups),
                       pa.ListArray.from_arrays(first, pa.array(position.astype(np.int32))),
                       pa.ListArray.from_arrays(first, pa.array(times)),
                       pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))]
            yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)
            some = [pa.array([x.tolist()], pa.list_(pa.int64())) for x in (pairs, np.bincount(position, minlength=len(pairs)))]
            yield pa.record_batch([pa.array([code]), *[pa.nulls(1, pa.array(x).type if not isinstance(x, pa.Array) else x.type)
                                                       for x in columns[1:9]], *some], names)
    return link


def _answer(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up the corpus counts of each text's links; ``answers`` has them by the pair's position in the slice."""
    texts, answers = texts.combine_chunks(), answers.combine_chunks()
    position = answers.column("position").to_numpy()
    count, best = np.zeros((2, int(position.max(initial=-1)) + 1), np.int64)
    count[position], best[position] = answers.column("n").to_numpy(), answers.column("best").to_numpy()
    places, times = texts.column("positions").combine_chunks(), texts.column("times").combine_chunks()
    owner = np.repeat(np.arange(len(texts)), np.diff(places.offsets.to_numpy()))
    at, times = places.flatten().to_numpy(), times.flatten().to_numpy()
    sums = []
    for value in (best, count):
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, owner, value[at] * times)
        sums.append(pa.array(total))
    kept = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1]).append_column("groups_sha256", texts.column("groups_sha256"))


def link_statistics(docs: DataFrame, byte_model_file: str, piece_model_file: str) -> DataFrame:
    """Per document the size of its alignment (see ``aligned``), and how usual its links are in the corpus.

    Two ids are linked where they share a group, and the count of a pair is the
    number of documents that link it.  n_best counts the links to the id that
    the first one is most often linked to (all of them, if they tie), and count_sum adds up
    the counts of all links.  groups_sha256 is the digest of the groups.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'alignment')}/links"
    links = _links(SLICE_TOKENS, _cut(docs, byte_model_file, piece_model_file))
    _chosen(docs).mapInArrow(links, "slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                      "positions array<int>, times array<long>, pairs array<long>, texts array<long>").write.parquet(path)
    rows = spark.read.parquet(path)
    asked = rows.where("pairs IS NOT NULL").select(F.col("slice").alias("asker"), F.posexplode(F.arrays_zip("pairs", "texts")).alias("position", "x"))
    asked = asked.select("asker", "position", F.col("x.pairs").alias("pair"), F.col("x.texts").alias("texts"))
    counts = asked.groupBy("pair").agg(F.sum("texts").alias("n"))
    # An id has at most as many partners as the other vocabulary has ids.
    counts = counts.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))).cast("int"))
    answers = asked.join(counts, "pair").select("asker", "position", "n", "best")
    return (rows.where("pairs IS NULL").drop("pairs", "texts").groupBy("slice").cogroup(answers.groupBy("asker"))
            .applyInArrow(_answer, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                          "count_sum long, groups_sha256 string"))
