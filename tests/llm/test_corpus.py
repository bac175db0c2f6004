"""Corpus operators against plain Python versions of their definitions, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from supplyscope.llm import (chat, contamination, context_mixing, language, license_rules, licenses, lines, pieces, quality, simhash,
                             toxicity)
from supplyscope.llm.spans import utf8

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: random ones, copies, near copies, shared lines, and odd cases."""
    rnd = random.Random(4)
    words = ["the", "of", "Haus", "été", "niño", "stone", "river", "a", "light", "und", "x" * 30, "1984"]
    found: dict[int, str | None] = {}
    for i in range(60):
        found[i] = "\n".join(" ".join(rnd.choices(words, k=rnd.randint(1, 30))) for _ in range(rnd.randint(1, 6)))
    for i in range(60, 75):
        found[i] = found[i - 60] + ("" if i % 2 else "\nA shared closing line")
    found |= {75: None, 76: "", 77: "\n\n", 78: " \t\r\n ", 79: "one", 80: "word " * 3000, 81: "漢字 \U00020000 ▁ <s> \x00",
              82: "Released under the MIT License.", 83: "GNU Lesser General Public License v2.1",
              84: "Licensed under the Apache\nLicense, Version 2.0", 85: "MIT license MIT license"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, texts):
    for row in quality.quality_filter(docs).collect():
        text, words = texts[row.doc_id] or "", _words(texts[row.doc_id])
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        full = [x for x in text.split("\n") if _words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_dup_lines, row.n_symbols) == (len(full) - len(set(full)), len(re.findall(r"[#*$%&|<>]", text)))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_rule_order_does_not_change_the_verdict(docs):
    found = quality.estimate(docs, quality.text_rules())
    counted = quality.text_statistics(docs).withColumn("a", quality.cascade(found))
    mirrored = [quality.Estimate(e.rule, 1 / e.seconds, 1 - e.rejected) for e in found]
    assert counted.withColumn("b", quality.cascade(mirrored)).filter("a <> b").count() == 0


def test_quality_verdict_and_clashing_columns(spark):
    """Made-up texts, each breaking one rule, with input columns named like the counts."""
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(5) for j in range(8)]
    texts = {"good": " ".join(words), "stutters": " ".join(f"{w} {w}" for w in words[:20]), "shouts": " ".join(words).upper(),
             "symbols": " # ".join(words), "prefixes": " ".join(f"{w} {w}x" for w in words[:20])}
    rows = [(name, text, 7, "own") for name, text in texts.items()]
    found = quality.quality_filter(spark.createDataFrame(rows, "doc_id string, text string, n_words int, counts string"))
    got = {r.doc_id: (r.kept, r.n_words) for r in found.filter("counts = 'own'").collect()}
    assert {name for name, (kept, _) in got.items() if kept} == {"good", "prefixes"}
    assert all(n == len(texts[name].split()) for name, (_, n) in got.items())


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_repeated_lines(docs, texts, batches):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line).strip("\x20\x09\x0a\x0b\x0c\x0d")

    split = {i: (t or "").split("\n") for i, t in texts.items()}
    owner: dict[str, int] = {}
    for i in sorted(split):
        for line in split[i]:
            owner.setdefault(key(line), i)
    for row in lines.drop_repeated_lines(docs, batches).collect():
        kept = [x for x in split[row.doc_id] if len(key(x)) < 10 or owner[key(x)] == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == (
            "\n".join(kept), len(split[row.doc_id]), len(split[row.doc_id]) - len(kept))


def test_line_counts_of_a_row_loaded_twice(spark):
    rows = [(1, "a line that repeats\nanother such line"), *[(2, "a line that repeats\nanother such line\nx")] * 2]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got) == [(1, 2, 0, rows[0][1]), *[(2, 3, 2, "x")] * 2]


def _fingerprint(text: str | None) -> int:
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[a] < root[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[b], changed = root[a], True
    return root


def test_simhash_groups(docs, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    root = _components(prints)
    for row in simhash.near_duplicates(docs).collect():
        assert row.fp % 2**64 == prints[row.doc_id] and row.component_id == root[row.doc_id]


def test_near_links_lose_no_pair(spark):
    rnd = random.Random(8)
    seeds = [rnd.getrandbits(64) for _ in range(20)]
    values = set(seeds)
    for _ in range(400):  # chains and clusters around made-up fingerprints
        value = rnd.choice(sorted(values))
        for _ in range(rnd.randint(1, 6)):
            value ^= 1 << rnd.randrange(64)
        values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v, v) for v in signed], "fp long, first_doc long"))
    got = {r.node: r.root for r in simhash.connected_components(links).collect()}
    want = _components({v: v % 2**64 for v in signed})
    assert len({got.get(v, v) for v in signed}) == len(set(want.values()))
    assert all((got.get(a, a) == got.get(b, b)) == (want[a] == want[b]) for a in signed[::7] for b in signed)


def test_benchmark_passages_with_edits(spark):
    rnd = random.Random(2)
    syllables = ["ba", "ke", "lu", "mi", "no", "sar", "tin", "vor", "wex", "zu"]

    def prose(n: int) -> str:
        return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(n))

    items = [prose(40) for _ in range(4)]
    near = items[1].replace(" ", "\n", 3).upper()
    near = near[:50] + near[53:120] + "q" + near[120:]
    rows = [(0, prose(300)), (1, f"{prose(50)} {items[0]} {prose(50)}"), (2, f"{prose(9)}. {near}"), (3, None), (4, ""),
            (5, items[2][:60] + prose(200)), (6, prose(20) + " " + items[0] + " " + items[3])]
    found = contamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [*enumerate(items), (9, None), (10, "short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1), (6, 0), (6, 3)}


def test_banded_alignment():
    def plain(wanted: bytes, text: bytes) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(wanted, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    rnd, pairs = random.Random(6), []
    for _ in range(60):
        wanted = bytes(rnd.choices(b"abcd", k=30))
        other = bytearray(wanted)
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randrange(len(other))
            other[at:at + rnd.randint(0, 1)] = bytes(rnd.choices(b"abcd", k=rnd.randint(0, 1)))
        region = bytes(rnd.choices(b"abcd", k=rnd.randint(0, 4))) + bytes(other)
        pairs.append((wanted[:rnd.randint(20, 30)], region))
    found = contamination.fewest_edits(*zip(*pairs), 4)
    assert found.tolist() == [min(plain(*pair), 5) for pair in pairs]
    assert [int(contamination.fewest_edits([a], [b], 4)[0]) for a, b in pairs] == found.tolist()


def _passages_found(items: list[str], texts: list[str]) -> set[tuple[int, int]]:
    index = contamination.PassageIndex.build(list(range(len(items))), pa.array(items))
    return {(doc, item) for doc, item, _, _ in index.matches(*utf8(pa.array(texts)))}


def test_excerpts_short_items_and_portions(monkeypatch):
    rnd = random.Random(8)
    long = " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(120))
    texts = [f"zz {long[at:at + 200]} zz" for at in range(0, len(long) - 200, 13)]
    items = [long, "two plus two", "0 " * 60]
    texts += ["is it two plus two?", "two plus twofold", "two plus two", "0 " * 3000, "0 " * 20]
    n = len(texts) - 5
    want = {(i, 0) for i in range(n)} | {(n, 1), (n + 2, 1), (n + 3, 2)}
    assert _passages_found(items, texts) == want
    monkeypatch.setattr(contamination, "PORTION", 50)
    assert _passages_found(items, texts[:n:9] + texts[n:n + 3]) == {
        *((i, 0) for i in range(len(texts[:n:9]))), (len(texts[:n:9]), 1), (len(texts[:n:9]) + 2, 1)}


def test_shared_openings_match_nothing():
    """Made-up benchmark items with one instruction, and texts that hold only the instruction."""
    rnd = random.Random(4)
    opening = "read the following question with care and then choose the one answer that fits it best of all "
    items = [opening + " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(17)) for _ in range(500)]
    texts = [opening + "".join(rnd.choices("klmnopqr ", k=300)) for _ in range(3)] + [items[7]]
    assert _passages_found(items, texts) == {(3, 7)}


def test_pieces_equal_the_library_and_round_trip(docs, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for row in pieces.encode_documents(docs).collect():
        text = texts[row.doc_id] or ""
        assert row.round_trip and row.n_tokens == len(row.tokens)
        if not set("▁\x00") & set(text):
            assert row.tokens == library.encode(text)


def test_pieces_of_a_very_long_word():
    """Half a million random letters without a space, made up for the test: memory must follow the length."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as f:
        codec = pieces.PieceCodec(f.read())
    text = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=500_000))
    tracemalloc.start()
    ids, _ = codec.encode([text])
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
    assert codec.decode(ids).decode() == text


def test_license_phrases_and_suppression(docs, texts):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[82].labels, found[82].first_word, found[82].n_words) == ("mit", 3, 5)
    assert (found[83].base_labels, found[83].labels) == ("gpl", "gpl,lgpl-2.1")
    assert found[84].labels == "apache,apache-2.0"
    assert (found[85].n_base, found[85].first_word, found[85].last_word) == (2, 0, 2)
    assert (found[75].n_words, found[75].labels, found[75].first_word, found[75].score) == (0, "", None, 0.0)
    for i, text in texts.items():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        assert found[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low))


@pytest.mark.parametrize("text, label", [
    ("licensed under the gplv3", "gpl-3.0"), ("gplv2", "gpl-2.0"), ("licensed under lgplv2 1", "lgpl-2.1"), ("agplv3", "agpl-3.0"),
    ("covered by the gpl", "gpl"), ("gpl v3", "gpl-3.0"), ("gpl 3 0 or later", "gpl-3.0"), ("mplv2 0", "mpl-2.0"),
    ("released to you under apache 2 0", "apache-2.0"), ("covered by the mit license", "mit"),
    ("available under a creative commons attribution 4 0 international license", "cc-by-4.0"),
    ("available under x11 and windows", None), ("available under vim and emacs", None), ("licensed under x11", "x11"),
    ("available under the vim license", "vim"), ("provided by the mit", None), ("a simple example of apache 2", None)])
def test_license_spellings(text, label):
    assert [rule.label for _, _, rule in licenses.detect(f" {text} ".encode())] == [label] * (label is not None)


def test_license_texts_are_found_by_any_of_their_passages():
    for label, passage in license_rules.CLAUSES:
        assert label in {rule.label for _, _, rule in licenses.detect(f" a {passage} b ".encode())}


def test_many_license_statements_in_one_text():
    """A long made-up text: settling its matches must not take a comparison of each with each."""
    text = b" gnu lesser general public license " * 50_000
    found = licenses.detect(text)
    assert len(found) >= 50_000
    for (a, b, rule), (c, d, other) in zip(found, found[1:]):
        assert not (a <= c and d <= b and rule.priority >= other.priority)


def test_chat_round_trip(spark):
    # Made-up chats: shared first turns, control strings, empty and null fields, repeated rows.
    chats = {1: [("user", "hi"), ("assistant", "hello")], 2: [("user", "hi"), ("assistant", "yes <|end|> no")],
             3: [("user", "hi"), ("assistant", "hello"), ("user", "<\\|x [INST] </s>"), ("assistant", "</s>[/INST]")],
             4: [("system", ""), ("assistant", None)], 5: [(None, "a\nb")], 6: [("user", "hi"), ("assistant", "hello")]}
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    packs = chat.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = packs.collect()
    assert sum(len(p.segments) for p in whole) < len(rows)
    for p in whole:
        for s in p.segments:  # positions count exactly the tokens that are seen before
            assert s.position == sum(x.end - x.start for x in s.sees)
    for row in chat.read_conversations(packs).collect():
        turns = [(r or "", t or "") for r, t in chats[row.conv_id]]
        loss = "".join(t for r, t in turns if r == "assistant")
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_word_scores(docs, texts):
    training = docs.filter("doc_id % 3 = 0")
    found = context_mixing.score_texts(docs.selectExpr("doc_id", "doc_id % 3 <> 0 held_out", "text"), training, 5)

    def tokens(i: int) -> list[str]:
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(texts[i])] + ["\n"]

    count = Counter(t for i in texts if i % 3 == 0 for t in tokens(i))
    total = sum(count.values())
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        mine = tokens(row.doc_id)
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in mine)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(mine), sum(t in count for t in mine), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_mixer_gives_a_distribution():
    rnd = np.random.default_rng(0)
    context = int.from_bytes(b"abcd") << 8
    codes, n = context + rnd.permutation(256)[:90], rnd.integers(1, 4, 90)
    tables = [context_mixing.GramCounts.of(order, codes, n) for order in context_mixing.ORDERS]
    mixer = context_mixing.ContextMixer(rnd.normal(0.3, 0.1, (5, 5)))
    assert math.isclose((10 ** mixer.log10(tables, np.arange(context, context + 256))).sum(), 1, rel_tol=1e-9)


def test_contexts_never_share_counts():
    """A million random contexts, each followed by one byte: nothing else may be counted after any of them."""
    rnd = np.random.default_rng(1)
    codes = np.unique(rnd.integers(0, 1 << 32, 1_000_000)) << 8
    codes += rnd.integers(0, 256, len(codes))
    n = rnd.integers(1, 9, len(codes))
    for bit, zeros, ones in context_mixing.bit_counts([context_mixing.GramCounts.of(4, codes, n)], codes):
        assert (np.where(bit, ones[0], zeros[0]) == n).all() and (np.where(bit, zeros[0], ones[0]) == 0).all()


def test_scores_do_not_depend_on_what_is_shared(docs):
    training = docs.filter("doc_id % 3 = 0")
    few, all_of_them = ({r.doc_id: r.score for r in context_mixing.score_texts(
        docs.selectExpr("doc_id", "doc_id % 3 <> 0 held_out", "text"), training, shared).collect()} for shared in (5, 10**6))
    assert few.keys() == all_of_them.keys()
    assert all(math.isclose(few[i], all_of_them[i], rel_tol=1e-9) for i in few)


def test_mixer_learns_from_every_byte(spark):
    texts = [f"text {i} of many" for i in range(1500)]
    counts = context_mixing.corpus_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    grams = context_mixing.by_context(counts.filter("kind = 1").select("code", "n"))
    seen, _ = context_mixing.bit_sums(grams, context_mixing.short_counts(grams), context_mixing.ContextMixer().record_sums).reshape(2, -1)
    assert math.isclose(seen.sum(), 8 * sum(len(t) + 1 for t in texts))


def test_language_and_toxicity_on_held_out_texts(spark):
    rnd = random.Random(9)
    # Made-up languages with their own syllables, and made-up insults that harm only beside a group's name.
    kinds = {"xa": ["ka", "ro", "mi", "tel"], "xb": ["schu", "ver", "ung", "zei"]}
    rows = []
    for i in range(2000):
        lang = rnd.choice(sorted(kinds))
        words = ["".join(rnd.choices(kinds[lang], k=rnd.randint(1, 3))) for _ in range(rnd.randint(5, 40))]
        insult, group = rnd.random() < 0.5, rnd.random() < 0.5
        words += ["grobnik"] * insult + ["tallfolk"] * group
        rnd.shuffle(words)
        rows.append((i, " ".join(words), lang, int(insult and group)))
    rows += [(5000, None, None, None), (5001, "123 !?", None, None), (5002, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language.fit(docs.filter("doc_id < 1600"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert np.mean([found[r[0]].lang_pred == r[2] for r in rows[1600:2000]]) > 0.97
    assert all(found[i].lang_pred == "und" and found[i].rejected and found[i].score == 0 for i in (5000, 5001, 5002))
    machine = toxicity.fit(docs.filter("doc_id < 1600"), docs.select("doc_id", "toxic").filter("doc_id < 1600"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs.selectExpr("*", "true held_out"), machine).collect()}
    assert np.mean([scored[r[0]].predicted == r[3] for r in rows[1600:2000]]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_unlearnt_languages_are_rejected():
    """Sentences made up for the test, in languages that the documents do not have."""
    strange = [
        "Kaupungin kirjasto avataan uudelleen ensi viikolla, kun pitkään kestänyt remontti on saatu valmiiksi.",
        "A városi könyvtár jövő héten újra megnyílik, miután a hosszú felújítás befejeződött.",
        "Biblioteka miejska zostanie ponownie otwarta w przyszłym tygodniu, gdy zakończy się długi remont.",
        "Şehir kütüphanesi uzun süren tadilat bittikten sonra gelecek hafta yeniden açılacak.",
        "De stadsbibliotheek gaat volgende week weer open nadat de lange verbouwing is afgerond.",
        "Stadsbiblioteket öppnar igen nästa vecka när den långa renoveringen är klar.",
        "Городская библиотека снова откроется на следующей неделе, когда закончится долгий ремонт."]
    docs = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet", columns=["text", "lang"]).to_pandas().dropna()
    learnt, others = docs[::2], docs[1::2]
    model = language.train(pa.array(learnt.text.tolist()), learnt.lang.tolist())

    def rejected(texts: list[str]) -> float:
        odds, usual = model.judge(*utf8(pa.array(texts)))
        return np.mean((odds.max(axis=1) < model.least_score) | (usual < model.least_usual))

    assert rejected(strange) > 0.8
    assert rejected(others.text.tolist()) < 0.01


def test_documents_without_id_and_repeated_rows(spark):
    """Made-up documents: one loaded twice, one without an id, and copies without an id of that and of another."""
    rnd = random.Random(11)
    a, b, c = (" ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(3))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (None, c)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in found) == sorted([a, b, c])
    assert {r.text: r.doc_id for r in found if r.text != b} == {a: 1, c: 2}
    # All lines of the last row stand in document 2, so line dedup leaves it empty.
    found = corpus_pipeline.one_of_each_group(spark, corpus_pipeline.unrepeated_lines(spark, docs, ""), "").collect()
    assert sorted(r.text for r in found) == sorted(["", a, b, c])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.quality_filter(none).count() == lines.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == pieces.encode_documents(none).count() == 0
    assert licenses.scan_licenses(none).count() == language.identify(none, language.fit(none)).count() == 0
    assert context_mixing.score_texts(none.selectExpr("doc_id", "true held_out", "text"), none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_matches(none, bench).count() == 0
    assert chat.read_conversations(chat.pack_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_spans_hash_equal_words_alike():
    from supplyscope.llm.spans import span_hashes, utf8, word_spans

    data, offsets = utf8(pa.array(["ab cd", None, "", "cd", "ab"]))
    starts, ends, words = word_spans(context_mixing.WORD[data], offsets)
    hashes = span_hashes(data, starts, ends)
    assert words.tolist() == [0, 2, 2, 2, 3, 4] and hashes[0] == hashes[3] and hashes[1] == hashes[2] != hashes[0]
