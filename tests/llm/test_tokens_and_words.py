"""Byte-pair encoding, tokenizer alignment and spelling variants against plain versions, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from supplyscope.llm import alignment, byte_pairs, pieces, spelling

ODD = [None, "", " ", "  \n ", "a  b", "a \x1c\x1db\x1f c", "don't  'll\n\nx\r\n\ty  ", "漢字 \U00020000 <|endoftext|> <s>", "▁ x",
       "x" * 30_000, " " * 20_000 + "y", "same words", "same words"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(3)
    parts = ["a", "B", "'s", " ", "  ", "\n", "é", "1", ".", "hello", " the", "\t", "字"]
    return ODD + ["".join(rnd.choice([*parts, chr(rnd.randrange(32, 0xD7FF))]) for _ in range(rnd.randint(1, 80))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(3)


def test_byte_pairs_equal_the_library_and_round_trip(docs, texts):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_pairs.PRE_TOKENS, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(docs)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_white_space_too_long_for_the_library():
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_pairs.PRE_TOKENS, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})
    text = "a" + " " * 1_500_000 + "b"
    assert library.decode(byte_pairs.encode_text(library, text)) == text


def _aligned(text: str | None, models) -> tuple | None:
    """Ids of both tokenizers, groups as text and the linked id pairs, token by token."""
    whole, other = models
    if not text:
        return None
    a, b = whole.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
    stand_in = alignment.byte_characters()
    spelt = [[bytes(map(stand_in.__getitem__, whole.id_to_token(i))) for i in a],
             [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]]
    if not b"".join(spelt[0]) == b"".join(spelt[1]) == (" " + text).encode():
        return None
    ends = [np.cumsum([len(s) for s in side]).tolist() for side in spelt]
    shared = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in shared]
    for side, ids in enumerate((a, b)):
        for i, end in zip(ids, ends[side]):
            groups[bisect_left(shared, end)][side].append(str(i))
    spans = [list(zip([0, *e], e)) for e in ends]
    links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (u, v) in zip(b, spans[1]) if s < v and u < e]
    return a, b, ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups), links


def test_alignment_and_link_counts(docs, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    whole.encode_special_tokens = True
    models = whole, SentencePieceProcessor(model_file=os.path.join(folder, pieces.MODEL_FILE))
    short = docs.filter("length(text) < 1000 or text is null")
    want = {i: _aligned(t, models) for i, t in enumerate(texts) if t is None or len(t) < 1000}
    count = Counter(pair for w in want.values() if w for pair in set(w[3]))
    best: dict[int, int] = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    aligned = alignment.align_documents(short)
    for row in aligned.collect():
        a, b, groups, _ = want[row.doc_id] or ([], [], "", [])
        assert (row.a_tokens, row.b_tokens, row.groups, row.n_groups) == (a, b, groups, groups.count("|"))
    rows = alignment.count_links(aligned).collect()
    assert len(rows) == len(want)
    for row in rows:
        links = want[row.doc_id][3] if want[row.doc_id] else []
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))


def test_sparse_product_equals_the_dense_one():
    rnd = np.random.default_rng(2)
    dense = [rnd.integers(0, 3, shape) * (rnd.random(shape) < 0.4) for shape in ((7, 9), (9, 5))]

    def sparse(m: np.ndarray) -> alignment.Csr:
        rows, columns = np.nonzero(m)
        return alignment.Csr(np.searchsorted(rows, np.arange(len(m) + 1)), columns, m[rows, columns])

    found = alignment.product(*map(sparse, dense))
    full = np.zeros((7, 5), int)
    full[np.repeat(np.arange(7), np.diff(found.offsets)), found.columns] = found.values
    assert (full == dense[0] @ dense[1]).all()
    assert (found.offsets == np.searchsorted(np.repeat(np.arange(7), np.diff(found.offsets)), np.arange(8))).all()


def _variants(texts: list[str | None]) -> dict[str, tuple]:
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    near: dict[str, set[str]] = {w: set() for w in count}
    holes: dict[tuple[str, int], list[str]] = {}
    for word in count:
        for i in range(len(word)):
            cut = word[:i] + word[i + 1:]
            if cut in count:
                near[word].add(cut)
                near[cut].add(word)
            holes.setdefault((cut, i), []).append(word)
    for group in holes.values():
        for word in group:
            near[word] |= set(group) - {word}
    form = {w: min(near[w], key=lambda x: (-count[x], x), default=None) for w in count}
    form = {w: f if f and count[f] >= 2 * count[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


def test_spelling_variants(spark):
    """Dense made-up words, among them some around the length at which the tree gives way to hashes."""
    rnd = random.Random(1)
    texts: list[str | None] = [" ".join("".join(rnd.choices("abcà×ÿ", k=rnd.randint(4, 7))) for _ in range(300)) for _ in range(60)]
    long = ["ab" * 40, "ab" * 40 + "c", "ab" * 39 + "cb", *("a" * n for n in range(62, 68)), "b" + "a" * 64, "X" * 900, "x" * 901]
    texts += [" ".join(long)] * 4 + [None, "", "é 1 2", "garden " * 40 + "gardens " * 12 + "gardenss " * 5]
    found = spelling.spelling_variants(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert got == _variants(texts) and any(f for f, *_ in got.values())


def test_nothing_from_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(none)).count() == 0
    assert alignment.count_links(alignment.align_documents(none)).count() == spelling.spelling_variants(none).count() == 0
