"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizations spell the same bytes. With a sparse matrix of tokens by bytes for
each, their product A·Bᵀ holds the bytes that a token of one shares with a token of
the other: the overlap links. Where tokens of both end at the same byte, a group of
tokens ends. The product with the matrix of tokens by groups would list all pairs in a
group, which grows with its square, so groups are kept as their two lists of tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.llm.byte_pairs import PRE_TOKENS, encode_text
from supplyscope.llm.packing import offsets_of, packed, ranges, unpacked
from supplyscope.llm.pieces import MODEL_FILE, SPACE
from supplyscope.llm.spans import text_slices
from supplyscope.session import checkpointed, ship_package

BYTE_FILE = "byte_bpe_50k.json"
SLICE_TOKENS = 250_000
BLOCK_TOKENS = 2_000_000
LINKS = "block long, number int, a int, b int, documents long"


class Csr(NamedTuple):
    """A sparse matrix: row i has ``values`` at ``columns`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self, n_columns: int) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        return Csr(offsets_of(np.bincount(self.columns, minlength=n_columns)), rows[order], self.values[order])


def product(left: Csr, right: Csr) -> Csr:
    """``left · right`` by rows: each entry of a row adds its multiple of the row of ``right`` that it points to."""
    lengths = np.diff(right.offsets)[left.columns]
    at = ranges(right.offsets[left.columns], lengths)
    rows = np.repeat(np.repeat(np.arange(len(left.offsets) - 1), np.diff(left.offsets)), lengths)
    columns, values = right.columns[at], np.repeat(left.values, lengths) * right.values[at]
    step = np.diff(rows) * (1 << 32) + np.diff(columns)
    if (step < 0).any():
        order = np.lexsort((columns, rows))
        rows, columns, values = rows[order], columns[order], values[order]
        step = np.diff(rows) * (1 << 32) + np.diff(columns)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(rows), 1), bool), step != 0]))
    sums = np.add.reduceat(values, first) if len(first) else values
    return Csr(np.searchsorted(rows[first], np.arange(len(left.offsets))), columns[first], sums)


def bytes_of_tokens(lengths: np.ndarray) -> Csr:
    """Matrix of tokens by bytes for tokens of these lengths end to end."""
    offsets = offsets_of(lengths)
    return Csr(offsets, np.arange(offsets[-1]), np.ones(offsets[-1], np.int32))


class Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: dict[int, bytes]):
        pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array(list(map(len, pieces)))
        self.starts = offsets_of(self.lengths)[:-1]
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.lengths[ids])]


def byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies: itself, or the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece one (B), each with the bytes of its tokens."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        values, characters = json.loads(byte_model), byte_characters()
        special = {t["content"] for t in values["added_tokens"]}
        ranks = {bytes(map(characters.__getitem__, t)): i for t, i in values["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.a = Vocabulary({i: t for t, i in ranks.items()})
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = Vocabulary({i: bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode()
                             for i, p in enumerate(names)})

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for each text with a space before it; none where it is empty or either spells other bytes."""
        none, out = np.zeros(0, np.int32), []
        for text, other in zip(texts, self.pieces.encode(texts, num_threads=1)):
            a, b = np.array(encode_text(self.coder, " " + text), np.int32), np.array(other, np.int32)
            want = b" " + text.encode()
            same = text and self.a.spell(a).tobytes() == want == self.b.spell(b).tobytes()
            out.append((a, b) if same else (none, none))
        return out


_pairs: dict[tuple[int, int], TokenizerPair] = {}


def shared_pair(byte_model: bytes, piece_model: bytes) -> TokenizerPair:
    """The tokenizers of two model files, kept by the Python worker for its next tasks."""
    key = (hash(byte_model), hash(piece_model))
    if key not in _pairs:
        _pairs.clear()
        _pairs[key] = TokenizerPair(byte_model, piece_model)
    return _pairs[key]


def read_models(byte_file: str | None = None, piece_file: str | None = None) -> tuple[bytes, bytes]:
    """Contents of the two model files, by default those in the folder named by TOKENIZER_DIR."""
    found = []
    for path, name in ((byte_file, BYTE_FILE), (piece_file, MODEL_FILE)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


class Groups(NamedTuple):
    """Tokens of texts end to end: for each group, where its tokens end in either list of ids."""

    a_ends: np.ndarray
    b_ends: np.ndarray


def token_groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Groups:
    """Cut two tokenizations of the same bytes wherever both have a token's end."""
    a, b = np.cumsum(a_lengths), np.cumsum(b_lengths)
    shared = np.intersect1d(a, b, assume_unique=True)
    return Groups(np.searchsorted(a, shared, "right"), np.searchsorted(b, shared, "right"))


class _Notation:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int):
        self.size = size
        self.marked = [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    def write(self, a: np.ndarray, b: np.ndarray, groups: Groups) -> str:
        n_a, n_b = (np.diff(ends, prepend=0) for ends in groups)
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[groups.a_ends - 1], b_marks[groups.b_ends - 1] = self.size, 2 * self.size
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(groups.b_ends - n_b, n_a)] = a + a_marks
        codes[np.arange(len(b)) + np.repeat(groups.a_ends, n_b)] = b + b_marks
        return "".join(map(self.marked.__getitem__, codes.tolist()))[:-1]


def align_documents(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Replace ``text`` by the ids of both tokenizers and the groups in which they align.

    Adds ``a_tokens`` and ``b_tokens`` (ids for a space and the text), ``n_groups`` and
    ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of each group, A first). A text that is
    null or empty, or that one of the tokenizers can't spell, has no tokens and no
    groups. Other columns and repeated rows are kept; columns named like the added
    ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    models = spark.sparkContext.broadcast(read_models(byte_file, piece_file))
    ids = T.ArrayType(T.IntegerType())
    added = [T.StructField("a_tokens", ids), T.StructField("b_tokens", ids), T.StructField("n_groups", T.LongType()),
             T.StructField("groups", T.StringType())]
    docs = docs.drop(*[f.name for f in added])
    schema = T.StructType([f for f in docs.schema.fields if f.name != "text"] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared_pair(*models.value)
        notation = _Notation(max(len(pair.a.lengths), len(pair.b.lengths)))
        for rows, data, offsets in text_slices(batches):
            found = pair.encode([str(data[a:b], "utf-8", "replace") for a, b in zip(offsets, offsets[1:])])
            groups = [token_groups(pair.a.lengths[a], pair.b.lengths[b]) for a, b in found]
            others = [rows.column(i) for i, name in enumerate(rows.schema.names) if name != "text"]
            lists = [pa.ListArray.from_arrays(pa.array(offsets_of(np.array([len(f[i]) for f in found])), pa.int32()),
                                              pa.array(np.concatenate([f[i] for f in found]))) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*others, *lists, pa.array([len(g.a_ends) for g in groups], pa.int64()),
                 pa.array([notation.write(a, b, g) for (a, b), g in zip(found, groups)], pa.string())], schema.names)

    return docs.mapInArrow(run, schema)


def _linked(aligned: DataFrame, models) -> DataFrame:
    """One row per block: its documents, the id pairs linked there, and which of them each document has how often."""
    fields = [f for f in aligned.schema.fields if f.name not in ("a_tokens", "b_tokens")]
    binary = [T.StructField(name, T.BinaryType()) for name in ("sizes", "numbers", "times", "a", "b", "documents")]
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(T.StructType(fields))), *binary])

    def tokens(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.asarray(column.offsets).astype(np.int64)
        return np.asarray(column.values)[offsets[0]:offsets[-1]], offsets - offsets[0]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = shared_pair(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in row_slices(batch, "a_tokens", BLOCK_TOKENS):
                pairs, times, sizes = [], [], []
                for part in row_slices(rows, "a_tokens", SLICE_TOKENS):
                    (a, a_at), (b, b_at) = (tokens(part.column(name)) for name in ("a_tokens", "b_tokens"))
                    links = overlaps(pair.a.lengths[a], pair.b.lengths[b])
                    codes = np.repeat(a.astype(np.int64), np.diff(links.offsets)) << 32 | b[links.columns]
                    ends = links.offsets[a_at]
                    for i, j in zip(ends, ends[1:]):
                        own, n = np.unique(codes[i:j], return_counts=True)
                        pairs.append(own)
                        times.append(n)
                        sizes.append(len(own))
                known, numbers, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
                others = [rows.column(f.name) for f in fields]
                inner = pa.StructArray.from_arrays(others, fields=[rows.schema.field(f.name) for f in fields])
                values = [np.array(sizes), numbers, np.concatenate(times), known >> 32, known & 0xFFFFFFFF, n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(inner)], pa.int32()), inner),
                     *(pa.array([packed(v)], pa.binary()) for v in values)], schema.names)
                block += 1

    return aligned.mapInArrow(link, schema)


def row_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the lists of a column hold about ``size`` values in each part, or belong to one row."""
    offsets = np.asarray(batch.column(column).offsets).astype(np.int64)
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        end = min(end, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def overlaps(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Csr:
    """Shared bytes of each A token and each B token, for tokens of these lengths over the same bytes."""
    b = bytes_of_tokens(b_lengths)
    return product(bytes_of_tokens(a_lengths), b.transposed(int(b.offsets[-1])))


def count_links(aligned: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Replace the token columns of aligned documents by figures of their overlap links.

    A link joins a token of A and one of B that share a byte. A pair of ids counts
    as many documents as hold it linked. Adds ``n_links``, ``n_best`` (links whose
    count no other partner of the same A id exceeds) and ``count_sum`` (over all
    links). Repeated rows are documents of their own.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    models = spark.sparkContext.broadcast(read_models(byte_file, piece_file))
    names = ["n_links", "n_best", "count_sum"]
    aligned = aligned.drop(*names)
    fields = [f for f in aligned.schema.fields if f.name not in ("a_tokens", "b_tokens")]
    schema = T.StructType(fields + [T.StructField(name, T.LongType()) for name in names])
    blocks = checkpointed(_linked(aligned, models))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *columns in zip(*(column.to_pylist() for column in batch.columns)):
                a, b, documents = map(unpacked, columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(a), block)), pa.array(np.arange(len(a), dtype=np.int32)), pa.array(a.astype(np.int32)),
                     pa.array(b.astype(np.int32)), pa.array(documents)], ["block", "number", "a", "b", "documents"])

    pairs = blocks.select("block", "a", "b", "documents").mapInArrow(listed, LINKS)
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("n"))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))
    back = pairs.join(counts, ["a", "b"]).select("block", "number", "n", "best")

    def total(texts: pa.Table, counted: pa.Table) -> pa.Table:
        number, n, best = (counted.column(name).to_numpy() for name in ("number", "n", "best"))
        numbers, times, sizes = (unpacked(texts.column(name)[0].as_py()) for name in ("numbers", "times", "sizes"))
        values, highest = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        values[number], highest[number] = n, best
        ends = offsets_of(sizes)
        sums = [np.diff(offsets_of(v)[ends]) for v in (times, times * highest[numbers], times * values[numbers])]
        rows = texts.column("rows").combine_chunks().flatten()
        return pa.Table.from_arrays([*rows.flatten(), *map(pa.array, sums)], schema.names)

    texts = blocks.select("block", "rows", "sizes", "numbers", "times")
    return texts.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(total, schema)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups of every document under two tokenizers, and how usual its links are in the whole corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    groups = F.when(F.size("a_tokens") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(docs).select(
        "doc_id", F.size("a_tokens").cast("long").alias("n_a"), F.size("b_tokens").cast("long").alias("n_b"), "n_groups",
        groups.alias("groups_sha256"), "a_tokens", "b_tokens")
    return count_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
