"""Signatures of software and content licences.

All patterns match text that was cut to lower-case words with single spaces, so
``apache license, version 2.0`` reads ``apache license version 2 0``. Each licence
has a pattern for its name; ``rules`` derives from it how a licence is granted, how
it is tagged and how it is mentioned. Clauses are sentences that occur in one
licence's own text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

V = r" ?(?:version|ver|v)? ?"

#: Licence identifier and the pattern of its name.
NAMES = {
    "mit": r"(?:the )?(?:mit|expat)(?: x11)?",
    "mit-0": r"mit no attribution",
    "apache-1.1": rf"apache(?: software)?(?: license)?{V}1 1",
    "apache-2.0": rf"apache(?: software)?(?: license)?{V}2(?: 0)?",
    "apache": r"apache(?: software)?",
    "gpl-1.0": rf"(?:gnu )?(?:gpl|general public license){V}1(?: 0)?",
    "gpl-2.0": rf"(?:gnu )?(?:gpl|general public license){V}2(?: 0)?",
    "gpl-3.0": rf"(?:gnu )?(?:gpl|general public license){V}3(?: 0)?",
    "gpl": r"(?:gnu )?(?:gpl|general public license)",
    "lgpl-2.0": rf"(?:gnu )?(?:lgpl|library general public license){V}2(?: 0)?",
    "lgpl-2.1": rf"(?:gnu )?(?:lgpl|lesser general public license){V}2 1",
    "lgpl-3.0": rf"(?:gnu )?(?:lgpl|lesser general public license){V}3(?: 0)?",
    "lgpl": r"(?:gnu )?(?:lgpl|(?:lesser|library) general public license)",
    "agpl-3.0": rf"(?:gnu )?(?:agpl|affero general public license){V}3(?: 0)?",
    "agpl": r"(?:gnu )?(?:agpl|affero general public license)",
    "gfdl-1.2": rf"(?:gnu )?(?:gfdl|free documentation license){V}1 2",
    "gfdl-1.3": rf"(?:gnu )?(?:gfdl|free documentation license){V}1 3",
    "gfdl": r"(?:gnu )?(?:gfdl|free documentation license)",
    "bsd-2-clause": r"(?:(?:simplified|freebsd) bsd|bsd 2 clause|2 clause bsd|two clause bsd)",
    "bsd-3-clause": r"(?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd|three clause bsd)",
    "bsd-4-clause": r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)",
    "0bsd": r"(?:0bsd|zero clause bsd|bsd zero clause)",
    "bsd": r"(?:bsd|berkeley software distribution)",
    "isc": r"isc",
    "mpl-1.0": rf"(?:mpl|mozilla public(?: license)?){V}1 0",
    "mpl-1.1": rf"(?:mpl|mozilla public(?: license)?){V}1 1",
    "mpl-2.0": rf"(?:mpl|mozilla public(?: license)?){V}2(?: 0)?",
    "mpl": r"(?:mpl|mozilla public)",
    "epl-1.0": rf"(?:epl|eclipse public(?: license)?){V}1(?: 0)?",
    "epl-2.0": rf"(?:epl|eclipse public(?: license)?){V}2(?: 0)?",
    "epl": r"eclipse public",
    "eupl-1.2": rf"(?:eupl|european union public(?: licence| license)?){V}1 2",
    "cddl-1.0": rf"(?:cddl|common development and distribution(?: license)?){V}1(?: 0)?",
    "cddl": r"(?:cddl|common development and distribution)",
    "cpl-1.0": rf"common public(?: license)?{V}1(?: 0)?",
    "artistic-1.0": rf"artistic(?: license)?{V}1(?: 0)?",
    "artistic-2.0": rf"artistic(?: license)?{V}2(?: 0)?",
    "zlib": r"zlib(?: libpng)?",
    "bsl-1.0": rf"boost software(?: license)?{V}1(?: 0)?",
    "boost": r"boost software",
    "busl-1.1": rf"business source(?: license)?{V}1 1",
    "unlicense": r"the unlicense",
    "wtfpl": r"(?:wtfpl|do what the fuck you want to public)",
    "ofl-1.1": rf"(?:sil )?open font(?: license)?{V}1 1",
    "odbl-1.0": r"(?:odbl|open database)",
    "ecl-2.0": rf"educational community(?: license)?{V}2(?: 0)?",
    "ms-pl": r"(?:ms pl|microsoft public)",
    "ms-rl": r"(?:ms rl|microsoft reciprocal)",
    "psf-2.0": r"(?:psf|python software foundation)",
    "php-3.01": rf"php(?: license)?{V}3 01",
    "postgresql": r"postgresql",
    "openssl": r"openssl",
    "vim": r"vim",
    "w3c": r"w3c(?: software)?",
    "x11": r"x11",
    "cc0-1.0": r"(?:cc0|cc zero|creative commons zero)(?: 1 0)?",
    "cc-by-nc-nd-4.0": r"(?:cc|creative commons) (?:by nc nd|attribution noncommercial noderivatives)(?: 4(?: 0)?)?",
    "cc-by-nc-sa-4.0": r"(?:cc|creative commons) (?:by nc sa|attribution noncommercial sharealike)(?: 4(?: 0)?)?",
    "cc-by-nc-4.0": r"(?:cc|creative commons) (?:by nc|attribution noncommercial)(?: 4(?: 0)?)?",
    "cc-by-nd-4.0": r"(?:cc|creative commons) (?:by nd|attribution noderivatives)(?: 4(?: 0)?)?",
    "cc-by-sa-3.0": r"(?:cc|creative commons) (?:by sa|attribution sharealike) 3(?: 0)?",
    "cc-by-sa-4.0": r"(?:cc|creative commons) (?:by sa|attribution sharealike)(?: 4(?: 0)?)?",
    "cc-by-3.0": r"(?:cc|creative commons) (?:by|attribution) 3(?: 0)?",
    "cc-by-4.0": r"(?:cc|creative commons) (?:by|attribution)(?: 4(?: 0)?)?",
}

#: Names that mostly mean a program or a body: they count as a licence only beside a word that says so.
PRODUCTS = {"openssl", "postgresql", "psf-2.0", "vim", "w3c", "x11", "zlib"}

#: Licence identifiers and a passage of each licence's own text or notice.
CLAUSES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
    ("cc0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain"),
]

GRANT = r"(?:licen[sc]ed|released|distributed|available|published|covered|provided) (?:to you )?"
TERMS = r"(?:the |an? )?(?:terms of (?:the |an? )?)?"
#: Abbreviations that name a licence even where the word does not stand in the text.
ABBREVIATIONS = ("gpl", "gfdl", " mpl", " cddl", " eupl")
#: A document without any of these words has no licence statement.
GATE = (b"licen", b"spdx", b"permission", b"redistribut", b"unencumbered", b"released under", b"provided",
        b"distributed under", b"advertising materials", b"openssl project", b"altered source", b"hereby granted",
        b"dedicated the work", b"available under", b"published under", b" to you under", b"covered",
        *[word.encode() for word in ABBREVIATIONS])


@dataclass(frozen=True)
class Signature:
    """Only texts with one of ``keywords`` are searched; of overlapping matches the higher ``priority`` wins."""

    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    priority: int
    confidence: float


def rules() -> list[Signature]:
    """All signatures, the highest priority first; within one, more specific names stand first."""
    def signature(label: str, keywords: list[str], body: str, priority: int, confidence: float) -> Signature:
        return Signature(label, tuple(word.encode() for word in keywords), re.compile(f" (?:{body})(?= )".encode()), priority,
                         confidence)

    found = [signature(label, [max(text.split(" "), key=len)], text, 4, 0.95) for label, text in CLAUSES]
    for label, name in NAMES.items():
        tag = re.sub("[^0-9a-z]+", " ", label)
        mention = name if "license)" in name else f"{name} licen[sc]e"
        words = ["licen", *[word for word in ABBREVIATIONS if word.strip() in name]]
        under = f"{GRANT}under {TERMS}{name}(?: licen[sc]e)?"
        if label in PRODUCTS:
            under = f"(?:{GRANT}under {TERMS}{mention}|licen[sc]ed under {TERMS}{name})"
        # What is provided by the MIT is under no licence yet, so after "by" the licence itself must be mentioned.
        found += [signature(label, ["spdx"], f"spdx license identifier {tag}(?: only| or later)?", 5, 1.0),
                  signature(label, [" under "], under, 3, 0.9),
                  signature(label, words, f"{GRANT}by {TERMS}{mention}", 3, 0.9),
                  signature(label, words, mention, 2, 0.7)]
    return sorted(found, key=lambda s: -s.priority)
