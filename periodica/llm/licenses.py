"""License notices in documents, matched by conditional compression.

Sentences that mention licensing words are the candidate blocks.  Each is compressed with
every template in turn as the compressor's dictionary: the better a template
predicts the block, the smaller the result.  The templates are ranked by how much
they save over no dictionary, and all that save anything are confirmed by comparing the
wording: the words of the template that the block lacks or changes are listed,
and only a block that keeps enough of them is a notice of that license.  A block
may be a notice of several licenses.

The name of a license by itself, as over its text, is a notice if it is the whole
sentence.  A notice that the sentence denies is none.

A sentence that is broken over several lines, as in the comment at the head of a
source file, is put together again where none of its lines is a notice by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.llm.batches import slices, utf8

#: (license, wording) of each notice to look for.
Templates = tuple[tuple[str, str], ...]
#: Notices by which texts declare their license; ``{version}`` stands for what varies.
TEMPLATES = (
    ("Apache", "Licensed under the Apache License, Version {version}."),
    ("Apache", "SPDX-License-Identifier: Apache-{version}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("GPL", "This work is licensed under the GNU General Public License, version {version}."),
    ("GPL", "SPDX-License-Identifier: GPL-{version}"),
    ("GPL", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation, version {version}."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version {version}."),
    ("LGPL", "SPDX-License-Identifier: LGPL-{version}"),
    ("LGPL", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
             "by the Free Software Foundation, version {version}."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License, version {version}."),
    ("AGPL", "SPDX-License-Identifier: AGPL-{version}"),
    ("AGPL", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
             "by the Free Software Foundation, version {version}."),
    ("MPL", "This work is subject to the terms of the Mozilla Public License, version {version}."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}."),
    ("MPL", "SPDX-License-Identifier: MPL-{version}"),
    ("BSD", "Use of this source code is governed by a BSD-style license."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met."),
    ("BSD", "SPDX-License-Identifier: BSD-{version}-Clause"),
    ("GPL", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions."),
    ("Boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
              "accompanying documentation covered by this license."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0", "SPDX-License-Identifier: CC0-{version}"),
    ("All rights reserved", "All rights reserved."),
)
#: Names of licenses as texts write them, after "licensed under" or alone.
NAMES = (
    ("Apache", "Apache License, Version {version}"),
    ("Apache", "Apache {version} License"),
    ("Apache", "Apache License"),
    ("MIT", "MIT License"),
    ("MIT", "MIT License (MIT)"),
    ("BSD", "BSD License"),
    ("BSD", "BSD {version}-Clause License"),
    ("BSD", "BSD {version}-Clause New or Revised License"),
    ("ISC", "ISC License"),
    ("Boost", "Boost Software License"),
    ("GPL", "GNU General Public License"),
    ("GPL", "GNU General Public License, version {version}"),
    ("GPL", "GPLv{version}"),
    ("GPL", "GPL {version}"),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "GNU Lesser General Public License, version {version}"),
    ("LGPL", "LGPLv{version}"),
    ("LGPL", "LGPL {version}"),
    ("AGPL", "GNU Affero General Public License"),
    ("AGPL", "GNU Affero General Public License, version {version}"),
    ("AGPL", "AGPLv{version}"),
    ("AGPL", "AGPL {version}"),
    ("MPL", "Mozilla Public License {version}"),
    ("MPL", "MPL {version}"),
    ("EPL", "Eclipse Public License {version}"),
    ("CC0", "CC0 {version}"),
    ("CC0", "CC0 {version} Universal"),
    ("CC-BY", "CC BY {version}"),
    ("CC-BY", "Creative Commons Attribution {version} International License"),
    ("CC-BY-SA", "CC BY-SA {version}"),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike {version} International License"),
    ("CC-BY-NC", "CC BY-NC {version}"),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial {version} International License"),
    ("CC-BY-ND", "CC BY-ND {version}"),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives {version} International License"),
    ("CC-BY-NC-SA", "CC BY-NC-SA {version}"),
    ("CC-BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike {version} International License"),
    ("CC-BY-NC-ND", "CC BY-NC-ND {version}"),
    ("CC-BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives {version} International License"),
)
TEMPLATES += tuple((license, f"Licensed under the {name}.") for license, name in NAMES)
#: These are notices only if they are all that a sentence says.
TITLES = NAMES + tuple((license, f"License: {name.removesuffix(' License')}") for license, name in NAMES)
#: Short, as a notice may be broken over lines anywhere; every template holds one.
CANDIDATE = re.compile(rb"licen[cs]e|copyright|reserved|redistribut|hereby|public domain|\bA?L?GPL|\bMPL|\bCC0|\bCC BY", re.I)
SENTENCE_END = re.compile(rb"(?<=[.!?])[ \t]+(?![\d])")
#: What starts a line of a comment in source code.
COMMENT = re.compile(rb"^\s*(?:/?\*+|//+|#+|--+|;+|%+|<!--)(?=\s)")
WORD = re.compile(r"[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)*|\{[a-z]+\}")
#: Words that do not change what a notice says, and verbs that say the same.
ARTICLES = frozenset(["the", "a", "an"])
VERBS = dict.fromkeys("available distributed issued offered provided published released licenced".split(), "licensed")
NEGATIONS = frozenset("not never no nor neither cannot isn wasn aren weren".split())

NOTICE_DDL = ("array<struct<license: string, line: int, notice: string, saved_bytes: int, version: string, "
              "missing: array<string>>>")
NOTICE = pa.list_(pa.struct([("license", pa.string()), ("line", pa.int32()), ("notice", pa.string()),
                             ("saved_bytes", pa.int32()), ("version", pa.string()), ("missing", pa.list_(pa.string()))]))


@dataclass(frozen=True)
class ScanOptions:
    """``min_wording`` is the share of a template's words that must agree."""

    min_wording: float = 0.9
    level: int = 3


@dataclass(frozen=True)
class Wording:
    """How a block words a template: where its words are in the block, which ones it lacks, the version it names.

    ``denied``: the block says that it is no such notice; ``alone``: it says nothing else.
    """

    words: frozenset[int]
    missing: list[str]
    version: str | None
    denied: bool
    alone: bool

    @property
    def share(self) -> float:
        """The share of the template's words that the block holds in order."""
        return len(self.words) / (len(self.words) + len(self.missing))


def words_of(text: str) -> list[str]:
    """The words that matter, each verb of licensing as the same one."""
    return [VERBS.get(word, word) for word in WORD.findall(text.lower()) if word not in ARTICLES]


def wording(template: str, block: str) -> Wording:
    """Compare a template with a block word by word."""
    wanted, found = words_of(template), words_of(block)
    fixed = [word for word in wanted if word[0] != "{"]
    places: dict[int, int] = {}
    for run in SequenceMatcher(None, fixed, found, autojunk=False).get_matching_blocks():
        places.update(zip(range(run.a, run.a + run.size), range(run.b, run.b + run.size)))
    version = None
    if "{version}" in wanted:
        # The number after the words before it, unless another license is named first.
        before = [place for at, place in places.items() if at < wanted.index("{version}")]
        following = found[max(before, default=-1) + 1:]
        version = next((word for word in following if word[0].isdigit() or word in ("or", "and")), None)
        version = version if version and version[0].isdigit() else None
    first, last = min(places.values(), default=0), max(places.values(), default=-1)
    denied = any(found[at] in NEGATIONS and at not in places.values() for at in range(max(first - 3, 0), last))
    return Wording(frozenset(places.values()), [word for at, word in enumerate(fixed) if at not in places], version, denied,
                   len(places) + (version is not None) == len(found))


def sentences(text: bytes) -> Iterator[list[tuple[int, bytes]]]:
    """Each sentence as its parts (line number, text) on successive lines; a blank line ends a sentence too."""
    parts: list[tuple[int, bytes]] = []
    for at, line in enumerate(text.split(b"\n")):
        line = COMMENT.sub(b"", line).strip()
        for part in SENTENCE_END.split(line):
            if part:
                parts.append((at, part))
            if parts and (not part or part[-1:] in b".!?"):
                yield parts
                parts = []
    if parts:
        yield parts


class Scanner:
    """The templates as compression dictionaries."""

    def __init__(self, templates: Templates, titles: Templates, options: ScanOptions):
        self.first_title = len(templates)
        templates += titles
        self.templates, self.options = templates, options
        self.plain = zstandard.ZstdCompressor(level=options.level)
        self.primed = [zstandard.ZstdCompressor(level=options.level, dict_data=zstandard.ZstdCompressionDict(
            text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for _, text in templates]
        self.fixed = [[word for word in words_of(text) if word[0] != "{"] for _, text in templates]
        self.seen: dict[bytes, list[dict]] = {}

    def match(self, block: bytes) -> list[dict]:
        """The licenses whose notice a block is.

        A template whose words in the block are all words of another one's notice is
        explained by that one, as the GPL's are by the LGPL's.  Of several wordings of
        one license, that with the most words counts.
        """
        text, block = block.decode("utf-8", "replace"), block.lower()
        size = len(self.plain.compress(block))
        saved = [size - len(compressor.compress(block)) for compressor in self.primed]
        ranked = sorted((at for at in range(len(saved)) if saved[at] > 0), key=lambda at: (-saved[at], at))
        present = set(words_of(text))
        # Templates with too many words that are nowhere in the block cannot agree and are not aligned with it.
        worded = [(at, wording(self.templates[at][1], text)) for at in ranked
                  if sum(word in present for word in self.fixed[at]) >= self.options.min_wording * len(self.fixed[at])]
        notices: dict[int, Wording] = {}
        for at, found in sorted(worded, key=lambda pair: (-len(pair[1].words), -pair[1].share)):
            if found.share < self.options.min_wording or found.denied or at >= self.first_title and not found.alone:
                continue
            named = {self.templates[other][0] for other in notices}
            if self.templates[at][0] not in named and not any(found.words <= other.words for other in notices.values()):
                notices[at] = found
        return [{"license": self.templates[at][0], "notice": text, "saved_bytes": saved[at], "version": found.version,
                 "missing": found.missing} for at, found in sorted(notices.items())]

    def known(self, block: bytes) -> list[dict]:
        """``match``, remembered for the blocks seen lately; blocks without licensing words are not compressed."""
        if not CANDIDATE.search(block):
            return []
        if len(self.seen) > 10_000:
            self.seen.clear()
        if block not in self.seen:
            self.seen[block] = self.match(block)
        return self.seen[block]

    def scan(self, text: bytes) -> list[dict]:
        """The notices among the sentences of a text, with the numbers, from 0, of the lines they start on."""
        if not CANDIDATE.search(text):
            return []
        notices = []
        for sentence in sentences(text):
            found = [{"line": at, **notice} for at, part in sentence for notice in self.known(part)]
            if not found and len(sentence) > 1:
                found = [{"line": sentence[0][0], **notice} for notice in self.known(b" ".join(part for _, part in sentence))]
            notices += found
        return notices


def license_notices(text: Column, templates: Templates, titles: Templates, options: ScanOptions) -> Column:
    """The license notices in a text column; null counts as empty."""

    @F.arrow_udf(NOTICE_DDL)
    def scan(column: pa.Array) -> pa.Array:
        scanner = Scanner(templates, titles, options)
        return pa.array([scanner.scan(text) for texts in slices(column) for text in texts], NOTICE)

    return scan(utf8(text))


def scan_licenses(docs: DataFrame, templates: Templates = TEMPLATES, titles: Templates = TITLES,
                  options: ScanOptions = ScanOptions(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice and license it names: id, ``license``, ``line`` (number from 0), ``notice``, ``saved_bytes``, ``version``
    and ``missing``, the template's words that the notice lacks.

    Null, empty and unlicensed texts give no row; repeated rows and repeated
    notices give a row each; other columns are ignored, whatever their names.
    """
    found = license_notices(F.col(text_col), templates, titles, options)
    return docs.select(F.col(id_col), F.explode(found).alias("found")).select(
        id_col, *(F.col(f"found.{name}").alias(name)
                  for name in ("license", "line", "notice", "saved_bytes", "version", "missing")))
