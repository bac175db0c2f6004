"""Byte-level byte-pair encoding of whole texts by way of the corpus's distinct words, and decoding.

Texts are cut into words, each with the white-space character before it. No
pre-token reaches from one such word into the next, so a word has the same ids
wherever it stands. Each block of texts keeps its words' positions as numbers and
deals its distinct words out by hash: all copies of a word meet in one task, which
encodes it once. The ids then go back to their blocks, where the positions put them
in order. What moves is each block's vocabulary, not each occurrence, so a frequent
word weighs no more than a rare one.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.llm.packing import offsets_of, packed, ranges, unpacked
from supplyscope.llm.spans import text_slices
from supplyscope.session import output_path, ship_package

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank file.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern means it; Python also counts four control characters.
SPACE, VISIBLE = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORDS = re.compile(rf"{SPACE}?{VISIBLE}+|{SPACE}+(?!{VISIBLE})")
SEEN = re.compile(VISIBLE)
WORD_END = re.compile(rf"{VISIBLE}(?={SPACE})")
BLOCK_BYTES = 16_000_000
WINDOW_CHARS = 1_000_000
REMEMBERED = 1_000_000
#: The library splits texts of this length whatever they hold; runs of white space of a million characters stop it.
SAFE_CHARS = 100_000

DEALT = "block long, part int, words binary, lengths binary"
ENCODED = "block long, part int, ids binary, counts binary"


def read_ranks(ranks_file: str | None = None) -> dict[bytes, int]:
    """Ids of the tokens in a rank file, by default the one in the folder named by TOKENIZER_DIR."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def windows(text: str, size: int = WINDOW_CHARS) -> Iterator[str]:
    """Cut a long text at ends of words, so that the words of one part are few at a time."""
    start = 0
    while len(text) - start > size and (end := WORD_END.search(text, start + size)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


class _Block:
    """The texts of one slice as word numbers, frequent words having small ones."""

    def __init__(self, texts: Iterator[str], parts: int):
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        found, counts = [np.zeros(0, np.uint32)], []
        for text in texts:
            own = [np.fromiter(map(numbers.__getitem__, WORDS.findall(part)), np.uint32) for part in windows(text)]
            found += own
            counts.append(sum(map(len, own)))
        codes = np.concatenate(found)
        order = np.argsort(-np.bincount(codes, minlength=len(numbers)), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        names = [name.encode() for name in numbers]
        self.words = [names[i] for i in order]
        self.codes, self.counts = rank[codes], np.array(counts, np.int64)
        self.parts = np.fromiter((crc32(word) % parts for word in self.words), np.int64, len(self.words))

    def dealt(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Each part's number, its words end to end and their lengths."""
        order = np.argsort(self.parts, kind="stable")
        cuts = np.flatnonzero(np.diff(self.parts[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            words = [self.words[i] for i in order[a:b]]
            body = b"".join(words)
            yield (int(self.parts[order[a]]), len(body).to_bytes(8, "little") + pa.compress(body, "zstd", asbytes=True),
                   packed(np.array(list(map(len, words)))))


def _cut(docs: DataFrame, parts: int) -> DataFrame:
    """One row per block with its documents and word numbers, and one for each part of its vocabulary."""
    fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(f for f in docs.schema.fields if f.name != "text")]
    binary = [T.StructField(name, T.BinaryType()) for name in ("sizes", "codes", "parts", "words", "lengths")]
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("part", T.IntegerType()),
                           T.StructField("rows", T.ArrayType(T.StructType(fields))), *binary])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (rows, data, offsets) in enumerate(text_slices(batches, size=BLOCK_BYTES)):
            block = _Block((str(data[a:b], "utf-8", "replace") for a, b in zip(offsets, offsets[1:])), parts)
            others = [rows.column(i) for i, name in enumerate(rows.schema.names) if name != "text"]
            inner = pa.StructArray.from_arrays(others, fields=[pa.field(f.name, o.type) for f, o in zip(fields, others)])
            dealt = list(block.dealt())
            none = [None] * len(dealt)
            columns = [
                pa.array([first + number] * (1 + len(dealt)), pa.int64()), pa.array([None, *(d[0] for d in dealt)], pa.int32()),
                pa.ListArray.from_arrays(pa.array([0] + [len(inner)] * (1 + len(dealt)), pa.int32()), inner,
                                         mask=pa.array([False] + [True] * len(dealt))),
                *(pa.array([packed(v), *none], pa.binary()) for v in (block.counts, block.codes, block.parts)),
                *(pa.array([None, *(d[i] for d in dealt)], pa.binary()) for i in (1, 2))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(cut, schema)


def _stored(blocks: DataFrame, buckets: int) -> DataFrame:
    """The blocks as a table on shared storage, bucketed so that texts need not move again to meet their ids."""
    spark = blocks.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    blocks.write.bucketBy(buckets, "block").option("path", output_path(spark, "text-blocks", name)).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalogue's entry; the files stay for this job
    return stored


def _encode_words(dealt: DataFrame, ranks) -> DataFrame:
    """The ids of every dealt word; each task encodes a word when it first meets it."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            ids, counts = [], []
            for body, lengths in zip(batch.column("words").to_pylist(), batch.column("lengths").to_pylist()):
                text = pa.decompress(body[8:], int.from_bytes(body[:8], "little"), "zstd", asbytes=True)
                ends = offsets_of(unpacked(lengths)).tolist()
                found = []
                for a, b in zip(ends, ends[1:]):
                    word = text[a:b]
                    own = known.get(word)
                    if own is None:
                        own = np.array(encode_word(coder, word.decode()), np.int32).tobytes()
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[word] = own
                    found.append(own)
                ids.append(packed(np.frombuffer(b"".join(found), np.int32)))
                counts.append(packed(np.array([len(f) // 4 for f in found])))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("part"), pa.array(ids, pa.binary()),
                                              pa.array(counts, pa.binary())], ["block", "part", "ids", "counts"])

    return dealt.mapInArrow(encode, ENCODED)


def encode_word(coder, word: str) -> list[int]:
    """Ids of one word; white space alone is one pre-token, too long at times for the library's splitting."""
    return coder.encode_ordinary(word) if SEEN.search(word) else coder._encode_single_piece(word)


def encode_text(coder, text: str) -> list[int]:
    """Ids of a whole text of any length."""
    if len(text) < SAFE_CHARS:
        return coder.encode_ordinary(text)
    return [i for part in windows(text) for word in WORDS.findall(part) for i in encode_word(coder, word)]


def encode_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Replace the column ``text`` of documents by ``tokens``, its byte-pair ids.

    The ids are those of the tiktoken library without special tokens; their strings
    are ordinary text. A null or empty text has no ids. Other columns and repeated
    rows are kept, an existing column ``tokens`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("tokens")
    fields = [f for f in docs.schema.fields if f.name != "text"]
    schema = T.StructType([*fields, T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    blocks = _stored(_cut(docs, parts), parts)
    dealt = blocks.filter("part is not null").select("block", "part", "words", "lengths").repartition(parts, "part")
    texts = blocks.filter("part is null").select("block", "rows", "sizes", "codes", "parts")

    def assemble(texts: pa.Table, encoded: pa.Table) -> pa.Table:
        encoded = encoded.sort_by("part")
        ids, counts = (np.concatenate([np.zeros(0, np.int64), *map(unpacked, encoded.column(name).to_pylist())])
                       for name in ("ids", "counts"))
        order = np.argsort(unpacked(texts.column("parts")[0].as_py()), kind="stable")
        starts, lengths = np.empty_like(counts), np.empty_like(counts)
        starts[order], lengths[order] = offsets_of(counts)[:-1], counts
        codes = unpacked(texts.column("codes")[0].as_py())
        tokens = ids[ranges(starts[codes], lengths[codes])].astype(np.int32)
        ends = offsets_of(lengths[codes])[offsets_of(unpacked(texts.column("sizes")[0].as_py()))]
        rows = texts.column("rows").combine_chunks().flatten()
        return pa.Table.from_arrays([*rows.flatten(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))],
                                    schema.names)

    return texts.groupBy("block").cogroup(_encode_words(dealt, ranks).groupBy("block")).applyInArrow(assemble, schema)


def decode_documents(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of the column ``tokens``, by looking each id up in the table of token bytes.

    The table is as large as the tokenizer's vocabulary, whatever the corpus. Null or
    no tokens give no bytes; an existing column ``decoded`` is replaced.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    ranks = read_ranks(ranks_file)
    pieces = dict(zip(ranks.values(), ranks))
    table = spark.sparkContext.broadcast([pieces.get(i, b"") for i in range(max(pieces) + 1)])
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(table.value), np.uint8)
        lengths = np.array(list(map(len, table.value)))
        starts = offsets_of(lengths)[:-1]
        for batch in batches:
            tokens = batch.column("tokens").fill_null(pa.scalar([], batch.schema.field("tokens").type))
            for row in range(0, batch.num_rows, 1_000):
                part = tokens.slice(row, 1_000)
                ids, ends = np.asarray(part.flatten()), offsets_of(np.diff(np.asarray(part.offsets)))
                text = data[ranges(starts[ids], lengths[ids])]
                ends = offsets_of(lengths[ids])[ends].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1_000).columns, decoded], schema.names)

    return encoded.mapInArrow(decode, schema)


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = decode_documents(encode_documents(docs))
    return found.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
