from periodica.llm.licenses import TEMPLATES, scan_licenses


def test_notices(spark, odd_docs, no_docs):
    text = ("Intro about a fishing license.\nThis file. Licensed under the Apache License, Version 2.0. More.\n"
            "Licensed under CC BY-SA 4.0.\nReleased under an MIT License.")
    docs = spark.createDataFrame([(1, text), (2, "copyright law is dull")], "doc_id long, text string")
    found = [(row.doc_id, row.line, row.license, row.version) for row in scan_licenses(docs).orderBy("line").collect()]
    assert found == [(1, 1, "Apache", "2.0"), (1, 2, "CC-BY-SA", "4.0"), (1, 3, "MIT", None)]
    assert scan_licenses(odd_docs).count() == scan_licenses(no_docs).count() == 0


# Heads of source files as many projects have them, wrapped as comments.
HEADS = {
    ("Apache", "2.0"): """// Copyright 2020 The Authors
//
// Licensed under the Apache License, Version 2.0 (the "License"); you may
// not use this file except in compliance with the License.""",
    ("MIT", None): """ * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    ("LGPL", "2.1"): """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""",
    ("GPL", "3"): """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    ("MPL", "2.0"): """-- This Source Code Form is subject to the terms of the Mozilla Public
-- License, v. 2.0. If a copy of the MPL was not distributed with this""",
    ("BSD", None): """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    ("AGPL", "3.0"): "# SPDX-License-Identifier: AGPL-3.0-or-later",
}


def test_notices_broken_over_lines(spark):
    docs = spark.createDataFrame([(i, f"code()\n\n{head}\n\nmore()") for i, head in enumerate(HEADS.values())], "doc_id long, text string")
    found = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(row.license, row.version) for row in found] == list(HEADS)


def test_repeated_long_and_nameless_texts(spark):
    """Made-up rows: a notice at the end of a very long text, one given twice, and one in a row without an id."""
    notice = "Released under the MIT License."
    rows = [(1, "word " * 200_000 + "\n" + notice), (2, f"{notice} {notice}"), (2, f"{notice} {notice}"), (None, notice)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, license string")
    assert sorted(str(row.doc_id) for row in scan_licenses(docs).collect()) == ["1", "2", "2", "2", "2", "None"]


def licenses_of(spark, texts):
    """Per text, its (license, version) pairs."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = scan_licenses(docs).collect()
    return [sorted((row.license, row.version) for row in rows if row.doc_id == i) for i in range(len(texts))]


def test_every_license_of_a_sentence(spark):
    gpl = "This work is licensed under the GNU General Public License, version 2"
    assert licenses_of(spark, [
        "// SPDX-License-Identifier: MIT OR Apache-2.0", "SPDX-License-Identifier: GPL-2.0-only OR LGPL-3.0-only",
        f"{gpl}, or the GNU Lesser General Public License, version 2.1.", f"{gpl}.", gpl.replace("General", "Lesser General"),
    ]) == [[("Apache", "2.0"), ("MIT", None)], [("GPL", "2.0"), ("LGPL", "3.0")], [("GPL", "2"), ("LGPL", "2.1")],
           [("GPL", "2")], [("LGPL", "2")]]


def test_notice_among_the_words_of_longer_ones(spark):
    """Made-up sentence: three long templates save more bytes than the short notice it starts with."""
    text = ("All rights reserved, though you can redistribute it and/or modify it under the terms published by the "
            "Free Software Foundation.")
    assert licenses_of(spark, [text]) == [[("All rights reserved", None)]]


def test_every_template_finds_itself(spark):
    texts = [text.replace("{version}", "2.0") for _, text in TEMPLATES]
    expected = [[(name, "2.0" if "{version}" in text else None)] for name, text in TEMPLATES]
    assert licenses_of(spark, texts) == expected
    assert licenses_of(spark, [text.replace(" ", "\n// ", 2) for text in texts if not text.startswith("SPDX")]) == [
        found for found, text in zip(expected, texts) if not text.startswith("SPDX")]


def test_wordings_people_use(spark):
    cases = {
        "Licensed under the MIT license.": [("MIT", None)], "MIT License": [("MIT", None)], "The MIT License (MIT)": [("MIT", None)],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [("MIT", None)],
        "License: MIT": [("MIT", None)], "BSD 3-Clause License": [("BSD", "3")], "Licensed under GPLv3.": [("GPL", "3")],
        "Released under the Apache 2.0 license.": [("Apache", "2.0")], "The code is available under the ISC license.": [("ISC", None)],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": [("CC-BY", "4.0")],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": [("CC-BY-NC", "4.0")],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": [("ISC", None)],
        "CC0 1.0 Universal": [("CC0", "1.0")], "Published under CC0 1.0.": [("CC0", "1.0")], "GNU GENERAL PUBLIC LICENSE": [("GPL", None)],
        "You may use it under the GPL 2.0, as it is distributed under the LGPL 2.1 too.": [("LGPL", "2.1")],
    }
    assert dict(zip(cases, licenses_of(spark, list(cases)))) == cases


def test_sentences_that_are_no_notices(spark):
    """Made-up sentences that speak of licenses without granting one."""
    assert not any(licenses_of(spark, [
        "Not released under the MIT License.", "The library is not licensed under the Apache License, Version 2.0.",
        "It was never published under the GPL 2.0.", "The MIT License is a popular choice.", "She got her driving license at MIT.",
        "BSD and MIT license texts differ in one clause.", "A fishing license is issued under state law.",
        "Copyright law protects all authors.", "The licensed nurse works under the general manager.",
        "Public domain films are shown on Mondays.", "The Apache helicopter was licensed under contract."]))
