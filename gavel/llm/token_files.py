"""Token ids of documents in ORC files: written in document order, read by stripe or by document.

ORC stores the ids with integer run-length encoding, keeps the smallest and
largest doc_id of every stripe and row group, and a Bloom filter on doc_id, so
readers skip the parts that can't hold the documents they want and split a file
at its stripes.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.text import slices, utf8
from gavel.session import ship_package

END = 2  # id that ends each document
SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
# Encoded pieces of text that a worker remembers, twice; rarer ones are encoded again when they return.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 100  # characters

#: Texts with these are encoded whole: a token may reach over a space inside wider white space, or be a special one.
_WHOLE = r"  | \n|\n | \z|<\||[\x00\t\r\x0b\x0c\x1c-\x1f\x{85}]"
#: Runs of Latin letters, digits and signs, which the tokenizer's split rule always parts.
_RUNS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-&(-/:-@\[-`{-~]+|\n(?!\n)")

#: Kinds of bytes; the apostrophe and all bytes of non-ASCII characters are OTHER, next to which only a space cuts.
OTHER, LETTER, DIGIT, SIGN, NEWLINE, SPACE = range(6)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[0x21:0x7F] = SIGN
_KIND[0x30:0x3A] = DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = LETTER
_KIND[[0x27, 0x0A, 0x20]] = OTHER, NEWLINE, SPACE
#: Whether a text is cut between two bytes, by 6 * kind of the first + kind of the second.
_CUT = np.array([b == SPACE or (a != b and a in (LETTER, DIGIT, SIGN) and b in (LETTER, DIGIT, SIGN, NEWLINE))
                 for a in range(6) for b in range(6)])


def cut_texts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where no token can reach over: all pieces in order, and each text's first piece.

    The pieces are views of the texts' own bytes.
    """
    data, ends = utf8(column)
    kind = _KIND[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _CUT[kind[:-1] * np.uint8(6) + kind[1:]]
    cut[ends] = True
    # A line break that stands alone is a token of its own.
    after = np.flatnonzero((kind[:-1] == NEWLINE) & cut[:-2]) + 1
    cut[after[np.isin(kind[after], (LETTER, DIGIT, SIGN))]] = True
    for i in np.flatnonzero(pc.match_substring_regex(column, _WHOLE).fill_null(False).to_numpy(zero_copy_only=False)):
        cut[ends[i] + 1:ends[i + 1]] = False
    edges = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pieces, np.searchsorted(edges, ends)


class Encoder(dict):
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of pieces that return.

    The tokenizer first splits a text by a fixed rule, under which a token may
    start with a space but never reaches over one, nor from letters to digits
    or signs.  The ids of a text are therefore those of its pieces, and each
    different piece of a batch is looked up once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(1, 0x250)}
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            runs = _RUNS.findall(piece)
            if runs == [piece]:  # needs no splitting, only the model's merges
                ids = array("I", [t.id for t in self.model.tokenize(piece.translate(self.letters))]).tobytes()
            elif runs and sum(map(len, runs)) == len(piece):
                ids = b"".join([self[r] for r in runs])
            else:
                ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) > LONGEST_REMEMBERED:
            return ids
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, texts: pa.Array, end: int) -> pa.ListArray:
        """The ids of each text, followed by ``end``."""
        pieces, first = cut_texts(texts)
        coded = pieces.dictionary_encode()
        found = [self[p] for p in coded.dictionary.to_pylist()] + [np.array([end], "<u4").tobytes()]
        ids = pa.ListArray.from_arrays(np.cumsum([0, *[len(x) // 4 for x in found]], dtype=np.int32),
                                       np.frombuffer(b"".join(found), "<i4"))
        order = np.insert(coded.indices.to_numpy(), first[1:], len(found) - 1)
        taken = ids.take(pa.array(order))
        return pa.ListArray.from_arrays(taken.offsets.take(pa.array(first + np.arange(len(first)))), taken.values)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(tokenizer_json)


def encode_sorted(docs: DataFrame, tokenizer_file: str, end: int = END) -> DataFrame:
    """Documents in ascending doc_id order over ascending partitions, with their token ids."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in slices(batches):
            ids = encoder(model.value).encode(batch.column("text"), end)
            ends = ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)),
                                   pa.array(total + ends[:-1]), pa.array(np.diff(ends)), ids],
                                  ["doc_id", "part", "part_start", "n_tokens", "ids"])
            total += int(ends[-1])
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return ordered.mapInArrow(encode, SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end: int = END) -> None:
    """Write the ids of every document, each followed by ``end``, to ORC files at ``path``.

    Documents lie in ascending doc_id order within and across files (rows
    without doc_id first, equal doc_ids by text).  A null or empty text is the
    ``end`` id alone.
    """
    (encode_sorted(docs, tokenizer_file, end).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents, or of some, read without the rest.

    ``start`` counts the ids of all documents before it.
    """
    files = spark.read.schema(SCHEMA).orc(path)
    # One small row for each file, so its size is bounded by the listing that the driver holds anyway.
    parts = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    if doc_ids is not None:
        files = files.where(F.col("doc_id").isin(doc_ids))
    return files.join(F.broadcast(parts), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): tokens that were read, with the CRC-32 of their ids as 32-bit little-endian."""
    ship_package(tokens.sparkSession)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B"), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            counts = np.diff(ends).astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), pa.array(counts), pa.array(sums, pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])
    return tokens.select("doc_id", "start", "ids").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
