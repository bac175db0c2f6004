"""Chat conversations as packed token trees for training.

Conversations that begin with the same turns share them: sorted by their turns,
they form a prefix tree in depth-first order, and each turn of the tree is written
once per pack. A turn's position ids go on from its parent's, and its attention
reaches the intervals of its ancestors only, so a model sees every conversation as
if it stood alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.pieces import MODEL_FILE, shared_codec
from supplyscope.session import ship_package

PACK_TOKENS = 32_768
PACK_CONVERSATIONS = 2_000
OPEN, CLOSE = "<|turn|>", "<|end|>\n"
_REST = r"(?=\||/?s>|/?INST\])"
_CONTROL, _ESCAPED = re.compile(rf"([<\[])(\\*){_REST}"), re.compile(rf"([<\[])\\(\\*){_REST}")

SPANS = "array<struct<start:int,end:int>>"
SEGMENTS = f"array<struct<start:int,end:int,text_start:int,text_end:int,position:int,loss:boolean,sees:{SPANS}>>"
PACKS = f"tokens array<int>, segments {SEGMENTS}, conversations array<struct<conv_id:bigint,segment:int>>"


def escape(text: str) -> str:
    """Put a backslash into what reads like a control string (``<|...``, ``<s>``, ``[INST]`` and their ends)."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


class _Pack:
    """One token sequence with the turns of a part of the prefix tree."""

    def __init__(self) -> None:
        self.tokens: list[int] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """Number of first turns that the last conversation also has."""
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        return same

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoded: list[list[list[int]]]) -> None:
        """Append a conversation; ``encoded`` has head, text and tail of each turn that isn't shared."""
        del self.path[len(turns) - len(encoded):]
        for turn, parts in zip(turns[len(self.path):], encoded):
            above = self.segments[self.path[-1][1]] if self.path else None
            sees = [dict(s) for s in above["sees"]] if above else []
            if above and sees and sees[-1]["end"] == above["start"]:
                sees[-1]["end"] = above["end"]
            elif above:
                sees.append({"start": above["start"], "end": above["end"]})
            start, text = len(self.tokens), len(self.tokens) + len(parts[0])
            for part in parts:
                self.tokens += part
            self.segments.append({
                "start": start, "end": len(self.tokens), "text_start": text, "text_end": text + len(parts[1]),
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "loss": turn[0] == "assistant", "sees": sees})
            self.path.append((turn, len(self.segments) - 1))
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})


def pack_conversations(turns: DataFrame, model_file: str | None = None) -> DataFrame:
    """Packs of token trees from rows ``conv_id, turn, role, text``.

    Turns follow ``turn``, then role and text; repeated rows are repeated turns. Null
    roles and texts are empty. A pack holds up to ``PACK_TOKENS`` tokens (more only for
    a single longer conversation) and ``PACK_CONVERSATIONS`` conversations, so turns
    shared by very many conversations are written once per pack. ``segments`` gives
    each turn's tokens, the part that is its text, its first position id, whether it
    counts for the loss, and the earlier tokens that it attends to.
    """
    spark = turns.sparkSession
    ship_package(spark)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, current = shared_codec(model.value), _Pack()
        schema = pa.schema([("tokens", pa.list_(pa.int32())), ("segments", _arrow_segments()), ("conversations", pa.list_(
            pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())])))])

        def done(p: _Pack) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"tokens": p.tokens, "segments": p.segments, "conversations": p.conversations}], schema)

        for batch in batches:
            for i in range(batch.num_rows):
                said = [(t["role"], t["text"]) for t in batch.column(1)[i].as_py()]
                new = _encoded(codec, said[current.shared(said):])
                size = sum(len(part) for parts in new for part in parts)
                if current.conversations and (len(current.tokens) + size > PACK_TOKENS
                                              or len(current.conversations) >= PACK_CONVERSATIONS):
                    yield done(current)
                    current, new = _Pack(), _encoded(codec, said)
                current.add(batch.column(0)[i].as_py(), said, new)
        if current.conversations:
            yield done(current)

    return ordered.select("conv_id", "turns").mapInArrow(pack, PACKS)


def _arrow_segments() -> pa.DataType:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    numbers = [(name, pa.int32()) for name in ("start", "end", "text_start", "text_end", "position")]
    return pa.list_(pa.struct([*numbers, ("loss", pa.bool_()), ("sees", spans)]))


def _encoded(codec, turns: list[tuple[str, str]]) -> list[list[list[int]]]:
    parts = [part for role, text in turns for part in (f"{OPEN}{escape(role)}\n", escape(text), CLOSE)]
    ids, ends = codec.encode(parts)
    cut = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
    return [cut[i:i + 3] for i in range(0, len(cut), 3)]


def read_conversations(packs: DataFrame, model_file: str | None = None) -> DataFrame:
    """What a model would see of each conversation in ``packs``, as counts and digests.

    Follows the attention intervals of a conversation's last turn, decodes them and
    undoes the template: ``turns_sha256`` covers role and text of every turn, each
    followed by a line end, ``loss_sha256`` the texts that count for the loss.
    """
    spark = packs.sparkSession
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model.value)
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = np.array(batch.column(0)[row].values)
                segments, found = batch.column(1)[row].as_py(), {}
                starts = {s["start"]: s for s in segments}
                convs = batch.column(2)[row].as_py()
                for leaf in {c["segment"] for c in convs}:
                    found[leaf] = _read(codec, tokens, starts, segments[leaf])
                columns = list(zip(*[(c["conv_id"], *found[c["segment"]]) for c in convs]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return packs.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long")


def _read(codec, tokens: np.ndarray, starts: dict[int, dict], leaf: dict) -> tuple[int, str, int, str, int]:
    said, loss, chars, n = hashlib.sha256(), [], 0, 0
    for span in [*leaf["sees"], {"start": leaf["start"], "end": leaf["end"]}]:
        at = span["start"]
        while at < span["end"]:
            turn = starts[at]
            cuts = [at, turn["text_start"], turn["text_end"], turn["end"]]
            head, text, tail = (codec.decode(tokens[a:b]).decode() for a, b in zip(cuts, cuts[1:]))
            chars += len(head) + len(text) + len(tail)
            role, text = unescape(head[len(OPEN):-1]), unescape(text)
            said.update(f"{role}\n{text}\n".encode())
            loss += [text] * turn["loss"]
            at, n = turn["end"], n + 1
    whole = "".join(loss)
    return n, said.hexdigest(), len(whole), hashlib.sha256(whole.encode()).hexdigest(), chars
