"""Encoding to and decoding from the pieces of a SentencePiece byte-pair model.

No piece crosses from one word into the next, so each distinct word is encoded
once. The new words of a slice are sorted and walked like a trie, depth first: the
forward pass keeps, for each prefix, its best segmentation, and the next word
starts from the prefix it shares with the last one.

The model ranks merges instead of giving each piece a probability. The best
segmentation of a prefix is therefore the one that byte-pair merging yields: its
last piece is the one that merging would leave beside the piece before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.spans import text_slices
from supplyscope.session import ship_package

SPACE = "▁"
WORDS = re.compile(r" *[^ \n]+|[ ]+|\n")
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED = 500_000
REMEMBERED_CHARS = 20_000_000


class PieceCodec:
    """Encodes words with the merges of a byte-pair model and remembers up to ``REMEMBERED`` of them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_proto=model)
        names = [known.id_to_piece(i) for i in range(known.get_piece_size())]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(names) if known.is_byte(i)}
        text = {i: p.replace(SPACE, " ") for i, p in enumerate(names)
                if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i))}
        self.names, self.ids = text, {p: i for i, p in text.items()}
        self.rank = {p: -known.get_score(i) for i, p in text.items() if len(p) > 1}
        self.bytes = [text[i].encode() if i in text else b"" for i in range(len(names))]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.halves = {p: self._split(p) for p in self.rank}
        for p in [p for p, halves in self.halves.items() if halves is None]:  # no merges lead to it
            del self.ids[p]
        self.packed = [np.int32(i).tobytes() for i in range(len(names))]
        self._link_pieces()
        self.beside: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def _link_pieces(self) -> None:
        """Build the automaton that tells, character by character, which pieces end there.

        A state stands for the longest beginning of a piece with which the text so far
        ends; ``shorter`` leads to the next longest one, and ``ending`` lists the pieces
        that end in this state, longest first.
        """
        self.moves: list[dict[str, int]] = [{}]
        self.shorter, self.ending = [0], [()]
        level = {0: sorted(self.ids)}
        depth = 0
        while level:
            below: dict[int, list[str]] = {}
            for state, pieces in level.items():
                for piece in pieces:
                    char = piece[depth]
                    after = self.moves[state].get(char)
                    if after not in below:
                        after = len(self.moves)
                        shorter = self._move(self.shorter[state], char) if depth else 0
                        self.moves.append({})
                        self.shorter.append(shorter)
                        own = self.ids.get(piece[:depth + 1])
                        self.ending.append((() if own is None else ((own, depth + 1),)) + self.ending[shorter])
                        self.moves[state][char] = after
                        below[after] = []
                    if len(piece) > depth + 1:
                        below[after].append(piece)
            level = below
            depth += 1

    def _move(self, state: int, char: str) -> int:
        """The state after one more character."""
        while (after := self.moves[state].get(char)) is None:
            if not state:
                return 0
            state = self.shorter[state]
        return after

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge comes last in building ``piece``; None if merging never builds it."""
        parts = list(piece)
        while len(parts) > 2:
            merges = [(self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(merges)
            if rank == np.inf:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two neighbouring pieces ends with just these two.

        Undoes the latest merge of either side again and again; the pieces that then
        touch must not merge earlier than the merge just undone.
        """
        rank, halves = self.rank, self.halves
        undone = (np.inf, 0)
        while True:
            joined = rank.get(left + right)
            if joined is not None and (joined, 1) < undone:
                return False
            a, b = rank.get(left, -1), rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a >= b:  # of equal merges the left one comes first, so the right one is undone first
                if a == b:
                    undone, right = (b, 1), halves[right][0]
                else:
                    undone, left = (a, 1), halves[left][1]
            else:
                undone, right = (b, 2), halves[right][0]

    def encode_words(self, words: list[str]) -> None:
        """Add words to those remembered; ``words`` are sorted.

        Each prefix keeps only its last piece and that piece's length. The ids are
        collected backwards from the end of the word, so memory grows with its length.
        """
        moves, ending, beside, size = self.moves, self.ending, self.beside, len(self.packed)
        states, last, lengths = [0], [-1], [0]
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:], last[shared + 1:], lengths[shared + 1:]
            state = states[shared]
            for char in word[shared:]:
                after = moves[state].get(char)
                state = self._move(state, char) if after is None else after
                states.append(state)
                for found, length in ending[state]:
                    left = last[-length]
                    if left >= 0:
                        apart = beside.get(left * size + found)
                        if apart is None:
                            apart = beside[left * size + found] = self._stay_apart(self.names[left], self.names[found])
                        if not apart:
                            continue
                    last.append(found)
                    lengths.append(length)
                    break
                else:
                    last.append(-1)
                    lengths.append(1)
            ids, end = [], len(word)
            while end:
                found = last[end]
                ids.append(self.packed[found] if found >= 0 else self._spell(word[end - 1]))
                end -= lengths[end]
            self.words[word] = b"".join(reversed(ids))
            self.remembered += len(word)
            before = word

    def _spell(self, char: str) -> bytes:
        """The ids of a character's bytes."""
        return b"".join(self.packed[self.byte_ids[b]] for b in char.encode("utf-8", "replace"))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end and the texts' offsets."""
        cut = [WORDS.findall(" " + t) if t else [] for t in texts]
        if len(self.words) > REMEMBERED or self.remembered > REMEMBERED_CHARS:
            self.words.clear()
            self.remembered = 0
        if len(self.beside) > REMEMBERED:
            self.beside.clear()
        self.encode_words(sorted(set(chain.from_iterable(cut)).difference(self.words)))
        found = [b"".join(map(self.words.__getitem__, words)) for words in cut]
        offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found], dtype=np.int64)])
        return np.frombuffer(b"".join(found), np.int32), offsets

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of piece ids, without the space put before the first word."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:]


_codecs: dict[bytes, PieceCodec] = {}


def shared_codec(model: bytes) -> PieceCodec:
    """The codec of a model, kept by the Python worker for its next tasks."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``tokens`` (piece ids), ``n_tokens`` and ``round_trip`` to documents.

    Ids equal those of the model's own library, except that the character U+2581,
    which it reads as a space, is spelt in bytes. So decoding gives every text back,
    which ``round_trip`` confirms. A null text is encoded like an empty one, to no
    ids. ``model_file`` defaults to a file in the folder named by TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    added = ["tokens", "n_tokens", "round_trip"]
    docs = docs.select(*[c for c in docs.columns if c not in added])
    names = docs.columns
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, " \
             "tokens array<int>, n_tokens long, round_trip boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model.value)
        for rows, data, offsets in text_slices(batches):
            raw = [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            ids, ends = codec.encode([t.decode("utf-8", "replace") for t in raw])
            same = [codec.decode(ids[a:b]) == t for t, a, b in zip(raw, ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                 pa.array(np.diff(ends)), pa.array(same, pa.bool_())], [*names, *added])

    return docs.mapInArrow(run, schema)


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs).select("doc_id", "n_tokens", "tokens", F.col("round_trip"))
