"""Licence statements in documents, found by ordered signature rules.

A keyword test spares most documents and most rules the regular expressions. The
matches of all rules are then settled by priority: one that lies inside a match of
the same or a higher priority is dropped, so "lesser general public license" is not
also reported as the general one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from supplyscope.llm.license_rules import GATE, Signature, rules
from supplyscope.llm.spans import normalized, text_slices
from supplyscope.session import ship_package

#: Phrases that are always counted, and the label each stands for.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
PLACES = re.compile(b" (?=(" + b"|".join(PHRASES) + b") )")

_rules = cache(rules)


def detect(text: bytes) -> list[tuple[int, int, Signature]]:
    """Start, end and signature of the licence statements in a text of words between single spaces."""
    if not any(word in text for word in GATE):
        return []
    found = [(m.start(), m.end(), rule) for rule in _rules() if any(word in text for word in rule.keywords)
             for m in rule.pattern.finditer(text)]
    # Outer matches first, so a match is inside an earlier one whose end lies at or behind its own.
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority))
    kept: list[tuple[int, int, Signature]] = []
    furthest: dict[int, int] = {}
    for start, end, rule in found:
        if all(reach < end for priority, reach in furthest.items() if priority >= rule.priority):
            kept.append((start, end, rule))
            furthest[rule.priority] = end
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels of whole texts, with the places of the always counted phrases.

    ``n_base``, ``first_word`` and ``last_word`` count and place the phrases of
    ``PHRASES``; ``labels`` adds what the signature rules find and ``score`` is the
    confidence of the best of them (0.5 for a phrase alone, 0 without any). A null
    text is empty and has no words, no labels and null places.
    """
    ship_package(docs.sparkSession)
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            words, ends = normalized(data, offsets)
            found = [_scan(words[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def _scan(words: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    text = b" " + words.strip(b" ") + b" "
    n_words = text.count(b" ") - 1 if len(text) > 2 else 0
    places = [(m.start(), PHRASES[m[1]]) for m in PLACES.finditer(text)] if b"license" in text else []
    found = detect(text)
    base = {label for _, label in places}
    first, last = (text.count(b" ", 0, places[i][0]) if places else None for i in (0, -1))
    score = max([0.5 * bool(places), *(rule.confidence for _, _, rule in found)])
    return (n_words, len(places), first, last, ",".join(sorted(base)),
            ",".join(sorted(base | {rule.label for _, _, rule in found})), float(score))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
