"""Detect the licences declared in a text by sentence matching (German et al., 2010)."""

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.corpus import texts
from tillwatch.llm.license_rules import (
    NAME_CONNECTORS,
    NEGATION,
    GRANT,
    KEYWORDS,
    LICENSE_NAMES,
    RULES,
    SENTENCES,
    USAGES,
    LicenseRule,
    grant_sentence_id,
    usage_of,
)

# Maximum unrelated sentences, such as list numbers and addresses, between two sentences of a rule.
MAX_GAP = 2

_SENTENCE_END = re.compile(
    r"(?<!\b[vV])(?<!\b(?:Inc|Ltd))[.!?][\"')]*\s+|\n[ \t\r#*/;-]*\n\s*"
)
_NOT_WORD = re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+")
_KEYWORD = re.compile(KEYWORDS, re.IGNORECASE)
_SENTENCE_PATTERNS = {
    name: re.compile(rf"\b(?:{pattern})\b") for name, pattern in SENTENCES.items()
}
_GRANT = re.compile(rf"\b(?:{GRANT})\b")
_NEGATION = re.compile(NEGATION)
_LICENSE_IDS = list(LICENSE_NAMES)
_NEXT_NAME = re.compile(
    rf"(?: (?:{NAME_CONNECTORS}))*? (?:{'|'.join(f'({name.pattern})' for name in LICENSE_NAMES.values())})\b"
)

_STATEMENT_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "sentences": pa.list_(pa.string()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "licenses": pa.list_(pa.string()),
        "usage": pa.string(),
        "statements": pa.list_(_STATEMENT_TYPE),
    }
)


class SentenceMatch(NamedTuple):
    """A recognised sentence: its identifier, its index in the text, and its span in code points."""

    identifier: str
    number: int
    start: int
    end: int


class LicenseStatement(NamedTuple):
    """A licence, the span that declares it, and the identifiers of the sentences in that span."""

    license: str
    start: int
    end: int
    sentences: list[str]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the sorted `licenses`, their `usage` and the supporting `statements`.

    `usage` is the strictest of `USAGES` among the licences. "All rights reserved" counts only
    when no licence is granted, since many licence texts begin with it. A text that declares no
    licence, including a null or empty text, gets empty lists and the usage `unknown`. Mere mentions
    of a licence and negated grants are ignored.

    Whole texts are scanned without a shuffle. Only those with a keyword are split into sentences.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statements = [[] for _ in range(batch.num_rows)]
            has_keyword = pc.match_substring_regex(
                batch["text"], KEYWORDS, ignore_case=True
            )
            for row in np.flatnonzero(has_keyword):
                statements[row] = list(
                    match_rules(
                        list(find_license_sentences(batch["text"][row].as_py()))
                    )
                )
            licenses = [
                sorted({statement.license for statement in doc_statements})
                for doc_statements in statements
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    licenses,
                    [*map(_strictest_usage, licenses)],
                    statements,
                ],
                _RESULT_SCHEMA,
            )

    return texts(docs).mapInArrow(scan_batches, from_arrow_schema(_RESULT_SCHEMA))


def find_license_sentences(text: str) -> Iterator[SentenceMatch]:
    """Yield the licence sentences of a text in order, once for each pattern match."""
    bounds = [0, *(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]
    for index, (start, end) in enumerate(pairwise(bounds)):
        sentence = text[start:end].rstrip()
        if _KEYWORD.search(sentence):
            for _, identifier in sorted(
                _classify_sentence(normalise_sentence(sentence))
            ):
                yield SentenceMatch(identifier, index, start, start + len(sentence))


def normalise_sentence(sentence: str) -> str:
    """Normalise case and spelling, and strip line wrapping, comment markers and punctuation."""
    normalised = (
        unicodedata.normalize("NFKC", sentence).lower().replace("licenc", "licens")
    )
    return _NOT_WORD.sub(" ", re.sub(r"(?<=\d)\+", " or later ", normalised)).strip()


def match_rules(
    sentences: Sequence[SentenceMatch], rules: Sequence[LicenseRule] = RULES
) -> Iterator[LicenseStatement]:
    """Yield a statement for the first matching rule at each position, consuming its sentences."""
    position = 0
    while position < len(sentences):
        rule_matches = (
            (rule, matched)
            for rule in rules
            if (matched := _match_rule(rule, sentences, position))
        )
        rule, matched = next(rule_matches, (None, []))
        if rule:
            identifiers = [sentence.identifier for sentence in matched]
            yield LicenseStatement(
                rule.license, matched[0].start, matched[-1].end, identifiers
            )
        position += max(len(matched), 1)


def _classify_sentence(sentence: str) -> Iterator[tuple[int, str]]:
    """Yield the offset and identifier of each pattern or grant matched in a normalised sentence."""
    for identifier, pattern in _SENTENCE_PATTERNS.items():
        for match in pattern.finditer(sentence):
            yield match.start(), identifier
    for grant in _GRANT.finditer(sentence):
        if not _NEGATION.search(sentence, max(grant.start() - 40, 0), grant.start()):
            position = grant.end()
            while name_match := _NEXT_NAME.match(sentence, position):
                yield name_match.start(name_match.lastindex), grant_sentence_id(
                    _LICENSE_IDS[name_match.lastindex - 1]
                )
                position = name_match.end()


def _match_rule(
    rule: LicenseRule, sentences: Sequence[SentenceMatch], start: int
) -> list[SentenceMatch]:
    """Return the sentences that match the rule from index `start`, or an empty list on mismatch."""
    matched: list[SentenceMatch] = []
    for expected_id in rule.sentences:
        candidate = (
            sentences[start + len(matched)]
            if start + len(matched) < len(sentences)
            else None
        )
        if (
            candidate
            and candidate.identifier == expected_id.removesuffix("?")
            and (not matched or candidate.number - matched[-1].number <= MAX_GAP + 1)
        ):
            matched.append(candidate)
        elif not expected_id.endswith("?"):
            return []
    return matched


def _strictest_usage(licenses: Sequence[str]) -> str:
    usages = set(map(usage_of, licenses))
    return max(usages - {"reserved"} or usages, key=USAGES.index, default="unknown")
