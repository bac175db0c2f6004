"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared once however many documents share them. Two that
differ in at most four of 64 bits agree on at least two of six blocks of bits,
so each fingerprint is dealt out under the fifteen pairs of blocks, and only
fingerprints with the same bits there meet. Within such a group they are sorted
by Gray rank and indexed by a hierarchy of nodes that hold the bits their
members share: two nodes whose shared bits already differ in more than four
places are ruled out with all their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.components import connected_components
from supplyscope.llm.spans import text_slices
from supplyscope.session import checkpointed, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
FAN_OUT = 8
BLOCKS = [0, 11, 22, 33, 44, 54, 64]
FULL = (1 << 64) - 1


def _masks() -> list[int]:
    """Bit masks of the pairs of blocks."""
    block = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(BLOCKS, BLOCKS[1:])]
    return [a | b for a, b in combinations(block, 2)]


MASKS = np.array(_masks(), np.uint64)


def fingerprint(text: bytes) -> int:
    """Bits set in more than half of the hashes of the text's shingles; 0 without words."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= SHINGLE_WORDS:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-SHINGLE_WORDS].tolist()]
    stops = (ends[SHINGLE_WORDS - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of each document's whole text."""
    ship_package(docs.sparkSession)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = [fingerprint(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(of, "doc_id long, fp long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over groups of fingerprints, each group sorted by Gray rank.

    ``levels[0]`` are the fingerprints themselves; a node above covers up to
    ``FAN_OUT`` neighbours of one group and holds the bits on which they agree.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        shared = np.full(len(values), FULL, np.uint64)
        self.levels = [(values, shared, groups, np.arange(len(values) + 1))]
        while len(values) > len(np.unique(groups)):
            first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            place = np.arange(len(values)) - np.repeat(first, np.diff([*first, len(values)]))
            starts = np.flatnonzero(place % FAN_OUT == 0)
            ones, some = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
            shared = np.bitwise_and.reduceat(shared, starts) & ~(ones ^ some)
            values, groups = ones & shared, groups[starts]
            self.levels.append((values, shared, groups, np.append(starts, len(place))))

    def links(self, most: int = MAX_BITS, chunk: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions within a group whose fingerprints differ in at most ``most`` bits, in portions."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        open_pairs = [(top, roots, roots)]
        while open_pairs:
            level, left, right = open_pairs.pop()
            if len(left) > chunk:
                half = len(left) // 2
                open_pairs += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
                continue
            values, shared, _, starts = self.levels[level]
            differ = np.bitwise_count((values[left] ^ values[right]) & shared[left] & shared[right])
            left, right = left[differ <= most], right[differ <= most]
            if level == 0:
                apart = left < right
                yield left[apart], right[apart]
            elif len(left):
                open_pairs.append((level - 1, *_children(starts, left, right)))


def _children(starts: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the given pairs of nodes, each unordered pair once."""
    wide, high = starts[left + 1] - starts[left], starts[right + 1] - starts[right]
    size = wide * high
    pair = np.repeat(np.arange(len(left)), size)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    a, b = starts[left][pair] + place // high[pair], starts[right][pair] + place % high[pair]
    return a[a <= b], b[a <= b]


def _spanning(n: int, portions: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n positions the smallest one it is linked with, directly or through others."""
    parent = np.arange(n)
    for left, right in portions:
        while True:
            a, b = parent[left], parent[right]
            open_ = a != b
            if not open_.any():
                break
            left, right = left[open_], right[open_]
            np.minimum.at(parent, np.maximum(a[open_], b[open_]), np.minimum(a[open_], b[open_]))
            while not np.array_equal(above := parent[parent], parent):
                parent = above
    return parent


def near_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that join the documents of all fingerprints within four bits of each other.

    ``distinct`` has each fingerprint ``fp`` once, with the document ``first_doc`` that stands for it.
    Per group only enough links to connect its near fingerprints are returned,
    at most one per member, however many pairs lie within the bound.
    """
    ship_package(distinct.sparkSession)
    keyed = distinct.select("fp", "first_doc", F.posexplode(F.array(*[F.lit(int(m)) for m in MASKS.view(np.int64)])).alias("mask_no", "mask"))
    keyed = keyed.select("fp", "mask_no", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "first_doc")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            rows = np.concatenate([rest, rows])
            last = np.flatnonzero((rows[:, 1:3] != rows[-1, 1:3]).any(axis=1)) if len(rows) else []
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            yield from _linked(rows[:cut])
            rest = rows[cut:]
        yield from _linked(rest)

    return keyed.repartition("mask_no", "key").sortWithinPartitions("mask_no", "key").mapInArrow(link, "a long, b long")


def _linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links within the complete groups of rows ``fp, mask_no, key, first_doc``, ordered by group."""
    if len(rows) < 2:
        return
    new = np.concatenate([[True], (rows[1:, 1:3] != rows[:-1, 1:3]).any(axis=1)])
    group = np.cumsum(new)
    shared = np.bincount(group)[group] > 1
    values, group, first_doc = rows[shared, 0].view(np.uint64), group[shared], rows[shared, 3]
    if not len(values):
        return
    order = np.lexsort([gray_rank(values), group])
    values, group, first_doc = values[order], group[order], first_doc[order]
    least = _spanning(len(values), GrayIndex(values, group).links())
    at = np.flatnonzero(least != np.arange(len(values)))
    yield pa.RecordBatch.from_arrays([pa.array(first_doc[at]), pa.array(first_doc[least[at]])], ["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of each document.

    Fingerprints of four-word shingles link at four or fewer differing bits; a
    component is all documents linked through others, named by its smallest
    ``doc_id``. Texts without words, null ones too, share the fingerprint 0. A
    document without an id joins those with its fingerprint, but links no others.
    """
    prints = checkpointed(fingerprints(docs))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    # Fingerprints go by their smallest document, so the smallest node of a component is its name.
    named = connected_components(near_links(distinct.filter("first_doc is not null")))
    named = distinct.join(named, F.col("first_doc") == F.col("node"), "left").select(
        "fp", F.coalesce("root", "first_doc").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
