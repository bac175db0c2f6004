"""Benchmark passages inside documents, found by q-gram filtering and banded alignment.

Texts are compared in lower case with everything but letters and digits taken as
one space. A passage of length w that stands in a document with at most e edits
shares at least w + 1 - q (e + 1) of its q-grams with the document, all on
diagonals at most e apart (the q-gram lemma). The filter counts shared q-grams in
overlapping bands of diagonals, keeps the bands that reach this bound, and only
these are aligned, many at a time. Shared q-grams are listed in portions, so that
neither a text that repeats itself nor an opening that many items share takes
memory in proportion to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.spans import normalized, text_slices, utf8
from supplyscope.session import ship_package

Q = 10
EDIT_SHARE = 0.06
PASSAGE = 150
STRIDE = 50
SHORT = 2 * Q
BLOCK_BYTES = 16_000_000
FILTER_BITS = 22
#: Shared q-grams listed, and bands aligned, at a time.
PORTION, ALIGNED = 2_000_000, 4_096


def grams(text: np.ndarray) -> np.ndarray:
    """32-bit hash of the Q bytes from each position on; alignment settles what collides."""
    one = text.astype(np.uint32)
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    four = two[:-2] * np.uint32(0x85EBCA77) + two[2:]
    eight = four[:-4] * np.uint32(0xC2B2AE3D) + four[4:]
    return (eight[:-2] * np.uint32(0x27D4EB2F) + two[8:]) * np.uint32(0x165667B1)


@dataclass(frozen=True)
class PassageIndex:
    """Passages of one block of benchmark items and their q-grams, sorted by hash."""

    items: np.ndarray
    passages: list[bytes]
    edits: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    members: np.ndarray

    @staticmethod
    def build(ids: list[int], texts: pa.Array) -> PassageIndex:
        """Items of up to ``PASSAGE + STRIDE`` bytes whole, longer ones as passages that start ``STRIDE`` apart."""
        items, passages = [], []
        text, offsets = normalized(*utf8(texts))
        for item, start, end in zip(ids, offsets, offsets[1:]):
            whole = text[start:end].tobytes().strip()
            last = len(whole) - PASSAGE
            parts = [whole[cut:cut + PASSAGE] for cut in (*range(0, last, STRIDE), last)] if last > STRIDE else [whole]
            passages += [part for part in parts if len(part) >= Q]
            items += [item] * (len(passages) - len(items))
        length = np.array([len(p) for p in passages], np.int64)
        edits = np.minimum((length * EDIT_SHARE).astype(np.int64), (length + 1) // Q - 2).clip(0)
        found = [grams(np.frombuffer(p, np.uint8)) for p in passages]
        hashes = np.concatenate([np.zeros(0, np.uint32), *found])
        owners = np.repeat(np.arange(len(passages)), [len(f) for f in found])
        places = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(f)) for f in found]])
        order = np.argsort(hashes, kind="stable")
        members = np.zeros(1 << FILTER_BITS, bool)
        members[hashes >> np.uint32(32 - FILTER_BITS)] = True
        return PassageIndex(np.array(items, np.int64), passages, edits, length + 1 - Q * (edits + 1), hashes[order],
                            owners[order], places[order].astype(np.int64), members)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text number, item, edits and passage length of the best match of each item in each text."""
        text, offsets = normalized(data, offsets)
        if len(text) < Q or not self.passages:
            return
        codes = grams(text)
        hits = self._dense(np.flatnonzero(self.members[codes >> np.uint32(32 - FILTER_BITS)]))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for docs, owners, lows in self._regions(codes, hits, offsets):
            for at in range(0, len(docs), ALIGNED):
                part = slice(at, at + ALIGNED)
                self._align(text, offsets, docs[part].tolist(), owners[part].tolist(), lows[part].tolist(), best)
        for (doc, item), (found, length) in sorted(best.items()):
            yield doc, item, found, length

    def _align(self, text: np.ndarray, offsets: np.ndarray, docs: list[int], owners: list[int], lows: list[int],
               best: dict[tuple[int, int], tuple[int, int]]) -> None:
        """Verify bands and keep the fewest edits of each text and item in ``best``."""
        open_bands: dict[int, list[tuple[tuple[int, int], bytes, bytes]]] = {}
        for doc, owner, low in zip(docs, owners, lows):
            key, wanted, edits = (doc, int(self.items[owner])), self.passages[owner], int(self.edits[owner])
            if best.get(key, (1, 0))[0] == 0:
                continue
            first, end = int(offsets[doc]), int(offsets[doc + 1])
            start, stop = max(low, first), min(low + len(wanted) + 3 * edits + 1, end)
            region = text[start:stop].tobytes()
            if len(wanted) < SHORT:
                around = b" " + text[first:start][-1:].tobytes() + region + text[stop:end][:1].tobytes() + b" "
                if b" " + wanted + b" " in around:
                    best[key] = 0, len(wanted)
            elif wanted in region:
                best[key] = 0, len(wanted)
            elif edits:
                open_bands.setdefault(edits, []).append((key, wanted, region))
        for edits, bands in open_bands.items():
            keys, wanted, regions = zip(*bands)
            for key, passage, found in zip(keys, wanted, fewest_edits(wanted, regions, edits).tolist()):
                if found <= edits and (key not in best or found < best[key][0]):
                    best[key] = found, len(passage)

    def _dense(self, hits: np.ndarray) -> np.ndarray:
        """Hits that stand in some window with enough hits for the least demanding passage."""
        need = int(self.bounds.min())
        if len(hits) < need:
            return hits[:0]
        reach = max(map(len, self.passages)) + 2 * int(self.edits.max())
        full = np.flatnonzero(hits[need - 1:] - hits[:len(hits) - need + 1] <= reach)
        inside = np.zeros(len(hits) + 1, np.int64)
        np.add.at(inside, full, 1)
        np.add.at(inside, full + need, -1)
        return hits[np.cumsum(inside[:-1]) > 0]

    def _regions(self, codes: np.ndarray, hits: np.ndarray,
                 offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Texts, passages and first diagonals of the bands with enough shared q-grams.

        Bands are 2 e + 1 wide and start e + 1 apart, so any e + 1 neighbouring
        diagonals lie together in one of them. Counts of bands that the next portion
        of hits can still reach are carried over to it.
        """
        first = np.searchsorted(self.hashes, codes[hits], "left")
        count = np.searchsorted(self.hashes, codes[hits], "right") - first
        hits, first, count = hits[count > 0], first[count > 0], count[count > 0]
        total = np.cumsum(count)
        longest = max(map(len, self.passages)) + 2 * int(self.edits.max()) + 2
        bands, texts = len(codes) + 2 * longest, len(offsets)
        keys, counts, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while at < len(hits):
            end = max(at + 1, int(np.searchsorted(total, total[at] - count[at] + PORTION, "right")))
            n = count[at:end]
            hit = np.repeat(hits[at:end], n)
            row = np.repeat(first[at:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = self.owners[row]
            number = np.searchsorted(offsets, hit, "right") - 1
            band = (hit - self.places[row] + longest) // (self.edits[owner] + 1)
            key = (owner * texts + number) * bands + band
            found, seen = np.unique(np.concatenate([key, key - 1]), return_counts=True)
            keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, seen]), len(keys)).astype(np.int64)
            owner, low = keys // bands // texts, keys % bands
            low = low * (self.edits[owner] + 1) - longest
            closed = low + longest < hits[end] if end < len(hits) else np.ones(len(keys), bool)
            full = closed & (counts >= self.bounds[owner])
            yield keys[full] // bands % texts, owner[full], low[full]
            keys, counts, at = keys[~closed], counts[~closed], end


def fewest_edits(wanted: Sequence[bytes], regions: Sequence[bytes], most: int) -> np.ndarray:
    """Fewest edits between each wanted passage and a part of its region; ``most + 1`` stands for more than ``most``.

    A region starts at its band's first diagonal, so row i of the alignment needs
    only the columns from i - most to i + 3 most + 1. Passages that have used up
    their edits leave the computation.
    """
    width, far = 4 * most + 2, most + 1
    lengths, sizes = np.array(list(map(len, wanted))), np.array(list(map(len, regions)))
    rows = int(lengths.max())
    pattern = np.full((len(wanted), rows), 257, np.int16)
    text = np.full((len(wanted), rows + width + most + 1), 256, np.int16)
    for i, (passage, region) in enumerate(zip(wanted, regions)):
        pattern[i, :len(passage)] = np.frombuffer(passage, np.uint8)
        region = region[:text.shape[1] - most]
        text[i, most:most + len(region)] = np.frombuffer(region, np.uint8)
    slots = np.arange(width, dtype=np.int16)
    state = np.where((slots >= most) & (slots - most <= sizes[:, None]), 0, far).astype(np.int16)
    result, alive = np.full(len(wanted), far), np.arange(len(wanted))
    for i in range(rows):
        cost = state + (text[:, i:i + width] != pattern[:, i:i + 1])
        cost[:, :-1] = np.minimum(cost[:, :-1], state[:, 1:] + 1)
        state = np.minimum(np.minimum.accumulate(cost - slots, axis=1) + slots, far)
        least = state.min(axis=1)
        ended = lengths[alive] == i + 1
        result[alive[ended]] = least[ended]
        going = (least <= most) & ~ended
        if going.sum() < 0.8 * len(alive):
            alive, state, text, pattern = alive[going], state[going], text[going], pattern[going]
            if not len(alive):
                break
    return result


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, matched_chars`` of each benchmark item found in a document.

    An item of up to 200 normalised bytes matches whole, a longer one by any of
    its passages of 150, so that every excerpt of 200 bytes is found; in both cases
    with edits in at most 6 of 100 bytes. Items of 10 to 19 bytes match exactly and
    between word borders. Shorter items, which are everyday words, null items and
    null texts match nothing. The benchmark
    is read in blocks of about ``BLOCK_BYTES``, each shared with all tasks.
    """
    ship_package(docs.sparkSession)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.filter("text is not null").select("item_id", "text").toArrow().combine_chunks()
        texts = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex.build(rows["item_id"].to_pylist(), texts))

        def search(batches: Iterator[pa.RecordBatch], shared=index) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_slices(batches):
                hits = np.array(list(shared.value.matches(data, offsets)), np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(hits[:, 0])),
                                                  *[pa.array(hits[:, i]) for i in (1, 2, 3)]],
                                                 ["doc_id", "item_id", "edits", "matched_chars"])

        hits = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, edits long, matched_chars long")
        found = hits if found is None else found.unionByName(hits)
    return found


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
