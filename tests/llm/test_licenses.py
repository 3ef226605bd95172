"""Test license detection in source files and web pages. Copyright holders are fictional."""

import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_rows,
    random_text,
    tokenize_words,
)
from tests.support import records, sample_dir, collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.corpus import read_corpus
from tillwatch.llm.license_rules import (
    KEYWORDS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCES,
    USAGES,
    usage_of,
)
from tillwatch.llm.licenses import find_license_sentences, match_rules, scan_licenses

BSD_OPENING = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, to deal in it, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU Lesser General Public License as published by the Free Software Foundation, either
version 2.1 of the License, or (at your option) any later version."""


def detect_licenses(text: str) -> list[str]:
    return [
        statement.license
        for statement in match_rules(list(find_license_sentences(text)))
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT, ["BSD-3-Clause"]),
        (BSD_OPENING + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"]),
        (BSD_OPENING + BSD_BINARY + BSD_SOURCE, [ALL_RIGHTS_RESERVED]),
        (
            BSD_OPENING + BSD_SOURCE + "One. Two. Three. " + BSD_BINARY,
            [ALL_RIGHTS_RESERVED],
        ),
        (MIT, ["MIT"]),
        (GPL, ["LGPL-2.1-or-later"]),
        (
            "It is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0-only"],
        ),
        ("// SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
        (
            "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;",
            ["MIT", "Apache-2.0"],
        ),
        ("Menu\nRELEASED  UNDER THE\nMIT LICENCE", ["MIT"]),
        (
            "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
            ["MPL-2.0"],
        ),
        (
            "Available under the Creative Commons Attribution-ShareAlike 3.0.",
            ["CC-BY-SA-3.0"],
        ),
        ("Licensed under CC BY-NC-ND.", ["LicenseRef-CC-BY-NC-ND"]),
        ("This is not licensed under the MIT License.", []),
        ("I read the MIT License and the GPL on a train.", []),
        ("Published under pressure, mit Mühe.", []),
    ],
)
def test_detects_license_when_sentences_match_rule_order(text, expected):
    assert detect_licenses(text) == expected


def test_every_rule_has_a_usage_and_every_sentence_a_keyword():
    assert {usage_of(rule.license) for rule in RULES} == set(USAGES)
    assert all(re.search(KEYWORDS, pattern) for pattern in SENTENCES.values())


def test_scan_returns_spans_and_most_restrictive_usage(spark):
    notice = "Licensed under CC BY-NC 4.0."
    long_text = f"😀 {random_text(50_000, 1)}. {notice} Released under the MIT License."
    rows = [
        (1, long_text),
        (2, "All rights reserved."),
        (3, f"{GPL} All rights reserved."),
    ]
    result_df = scan_licenses(make_corpus(spark, rows + EDGE_CASE_DOCUMENTS))

    expected = [
        (1, ["CC-BY-NC-4.0", "MIT"], "noncommercial"),
        (2, [ALL_RIGHTS_RESERVED], "reserved"),
        (3, ["LGPL-2.1-or-later", ALL_RIGHTS_RESERVED], "copyleft"),
        *((doc_id, [], "unknown") for doc_id, _ in EDGE_CASE_DOCUMENTS),
    ]
    assert collect_sorted_rows(result_df.drop("statements")) == sort_rows(expected)
    first_match = result_df.where("doc_id = 1").first().statements[0]
    assert long_text[first_match.start : first_match.end] == notice
    assert scan_licenses(make_corpus(spark, [])).isEmpty()


def test_query_detects_licenses_in_sample_data(spark):
    phrases = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0-only": "licensed under the gnu general public license, version 3",
        ALL_RIGHTS_RESERVED: "all rights reserved",
        "MIT": "released under the mit license",
    }
    sf_dir = sample_dir("sf0.01")
    expected = {
        doc_id: [
            name
            for name, phrase in phrases.items()
            if phrase in " ".join(tokenize_words(text))
        ]
        for doc_id, text, *_ in collect_sorted_rows(read_corpus(spark, sf_dir))
    }
    actual = {
        row["doc_id"]: row["licenses"]
        for row in records(queries.license_scan(spark, sf_dir))
    }
    assert actual == expected and any(expected.values())
