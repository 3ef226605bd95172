"""Sentence patterns and matching rules for licence detection.

Patterns are written for normalised sentences: lower case, "license" with an s, single spaces, and
no punctuation except decimal points. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Usage categories, from most to least permissive.
USAGES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A sequence of sentence ids that identifies a licence. A trailing `?` marks one optional."""

    license: str
    sentences: tuple[str, ...]


class LicenseName(NamedTuple):
    """The pattern for a licence's name in a grant sentence, and its usage category."""

    pattern: str
    usage: str


# A sentence with one of these phrases grants the licences named after the phrase.
GRANT = (
    r"(?:licensed|released|distributed|published|available|provided|shared|modify it)(?: \w+){0,2}?"
    r" under|licenses this file to you under|governed by|subject to the terms of"
    r"|spdx license identifier|^license"
)
NEGATION = r"\b(?:not|never|no longer|isn t|aren t)(?: \w+)? $"
NAME_CONNECTORS = (
    r"the|an?|terms|conditions|of|either|both|or|and|under|license|only|international"
)

# Licence sentence patterns by identifier, each reduced to the words that all variants share.
SENTENCES = {
    "rights_reserved": r"all rights reserved",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "as_is": r"software is provided as is without (?:warranty|any express or implied warranty)",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modif\w+",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "bsd_as_is": r"this software is provided by .{1,120} as is and any express(?:ed)? or implied",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted provided",
    "isc_as_is": r"the software is provided as is and .{1,60} disclaims? all warranties",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "boost_permission": r"permission is hereby granted free of charge to any person or organi\w+",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc0_waiver": r"has waived all copyright and related or neighbou?ring rights",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "gnu_no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "any_later_version": r"or (?:at your option )?any later version|(?<=\d )or later",
}

# Prefilter: every grant and every sentence that can begin or continue a rule contains one of these.
KEYWORDS = (
    r"licen[cs]|rights|permission|software|redistribution|warranty|governed|subject|"
    r"\bunder\b|later"
)

_GNU = {
    "GPL": (r"general public license(?: gpl)?|gpl", ("2.0", "3.0")),
    "LGPL": (
        r"(?:lesser|library) general public license(?: lgpl)?|lgpl",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": (r"affero general public license(?: agpl)?|agpl", ("3.0",)),
}
_CC_TERMS = {
    "BY": r"by|attribution",
    "NC": r"nc|non ?commercial",
    "SA": r"sa|share ?alike",
    "ND": r"nd|no ?deriv\w+(?: works)?",
}
_CC_USAGES = {
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
    "BY-NC": "noncommercial",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _versions(
    family: str, pattern: str, versions: tuple[str, ...], usage: str
) -> dict[str, LicenseName]:
    """Build a `LicenseName` for each version of a licence, followed by an unversioned fallback."""
    version_prefix = (
        r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    )
    names = {}
    for version in versions:
        major, minor = version.split(".")
        version_pattern = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
        name_pattern = (
            rf"(?:{pattern}){version_prefix} ?(?:version |v ?)?{version_pattern}(?!\.)"
        )
        names[f"{family}-{version}"] = LicenseName(name_pattern, usage)
    return names | {f"LicenseRef-{family}": LicenseName(pattern, usage)}


def _build_license_names() -> dict[str, LicenseName]:
    names = {
        "MIT": LicenseName(r"mit|expat", "permissive"),
        "ISC": LicenseName(r"isc", "permissive"),
        "Zlib": LicenseName(r"zlib", "permissive"),
        "BSL-1.0": LicenseName(r"boost software license|bsl 1\.0", "permissive"),
        "BSD-4-Clause": LicenseName(
            r"bsd 4 clause|4 clause bsd|original bsd", "permissive"
        ),
        "BSD-3-Clause": LicenseName(
            r"bsd 3 clause|(?:3 clause|new|modified) bsd", "permissive"
        ),
        "BSD-2-Clause": LicenseName(
            r"bsd 2 clause|(?:2 clause|simplified) bsd", "permissive"
        ),
        "LicenseRef-BSD": LicenseName(r"bsd", "permissive"),
        "Unlicense": LicenseName(r"unlicense", "public_domain"),
        "CC0-1.0": LicenseName(
            r"(?:creative commons )?cc0|creative commons zero", "public_domain"
        ),
    }
    names |= _versions("Apache", r"apache(?: software)?", ("1.1", "2.0"), "permissive")
    names |= _versions("MPL", r"mozilla public license|mpl", ("1.1", "2.0"), "copyleft")
    names |= _versions("EPL", r"eclipse public license|epl", ("1.0", "2.0"), "copyleft")
    names |= _versions(
        "GFDL", r"gnu free documentation license|gfdl", ("1.2", "1.3"), "copyleft"
    )
    for family, (pattern, versions) in _GNU.items():
        names |= _versions(family, rf"(?:gnu )?(?:{pattern})", versions, "copyleft")
    for terms, usage in _CC_USAGES.items():
        terms_pattern = " ".join(f"(?:{_CC_TERMS[term]})" for term in terms.split("-"))
        names |= _versions(
            f"CC-{terms}",
            f"(?:cc|creative commons) {terms_pattern}",
            _CC_VERSIONS,
            usage,
        )
    return names


# Patterns are tried in order, so a longer name must precede any name that is a prefix of it.
LICENSE_NAMES = _build_license_names()


def grant_sentence_id(license_name: str) -> str:
    """Return the identifier of a sentence that grants the licence by name."""
    return f"grants:{license_name}"


def usage_of(license_name: str) -> str:
    """Return the category in `USAGES` for a rule's licence."""
    if license_name == ALL_RIGHTS_RESERVED:
        return "reserved"
    return LICENSE_NAMES[
        license_name.removesuffix("-only").removesuffix("-or-later")
    ].usage


def _build_rules() -> list[LicenseRule]:
    bsd_prefix = "rights_reserved? bsd_permission bsd_source bsd_binary"
    rule_specs = [
        ("BSD-4-Clause", f"{bsd_prefix} bsd_advertising bsd_endorsement bsd_as_is?"),
        ("BSD-3-Clause", f"{bsd_prefix} bsd_endorsement bsd_as_is?"),
        ("BSD-2-Clause", f"{bsd_prefix} bsd_as_is?"),
        ("MIT", "rights_reserved? mit_permission mit_notice as_is?"),
        ("ISC", "rights_reserved? isc_permission isc_as_is?"),
        ("Zlib", "rights_reserved? as_is? zlib_permission zlib_origin"),
        ("BSL-1.0", "boost_permission as_is?"),
        ("Unlicense", "unlicense"),
        ("CC0-1.0", "cc0_waiver"),
        (
            "Apache-2.0",
            f"{grant_sentence_id('Apache-2.0')} apache_compliance? apache_copy?",
        ),
    ]
    for family, (_, versions) in _GNU.items():
        for name in (f"{family}-{version}" for version in versions):
            rule_specs += [
                (
                    f"{name}-or-later",
                    f"{grant_sentence_id(name)} any_later_version gnu_no_warranty?",
                ),
                (f"{name}-only", f"{grant_sentence_id(name)} gnu_no_warranty?"),
            ]
    rule_specs += [(name, grant_sentence_id(name)) for name in LICENSE_NAMES] + [
        (ALL_RIGHTS_RESERVED, "rights_reserved")
    ]
    return [
        LicenseRule(name, tuple(sentences.split())) for name, sentences in rule_specs
    ]


# The first matching rule applies at each recognised sentence, so more specific rules come first.
RULES = _build_rules()
