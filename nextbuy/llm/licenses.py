"""Detect license notices and tagged license expressions in text with a single Aho-Corasick pass."""

import re
import string
from collections.abc import Mapping

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from nextbuy.llm.columns import expand_struct
from nextbuy.llm.license_expressions import (
    RESTRICTIONS,
    UNKNOWN,
    evaluate_expression,
    parse_expression,
)
from nextbuy.llm.workers import WorkerSingleton, apply_text_udf

# Maps common license notice phrases, normalized to lowercase words, to their license family.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "apache 2 0": "apache",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "free and unencumbered software": "unlicense",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "gnu gpl": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
}

# An expression after the formal tag is always accepted. After an informal tag, all of its licenses must be known.
FORMAL_TAG = "spdx license identifier"
INFORMAL_TAGS = ("licence", "license", "licensed under")

SCAN_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>,"
    " expressions array<struct<word: long, expression: string, restriction: double>>,"
    " licenses array<string>, restriction double"
)

_SPACE = ord(" ")
_WORD_BYTES = (string.digits + string.ascii_lowercase).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in bytes(range(256)).lower()
)
_TAG_SEPARATOR = re.compile(rb"[\"']?[ \t]*[:=]?[ \t]*[\"']?")


def _pad_with_spaces(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that padded phrases match only on word boundaries."""
    return b" ".join([b"", *words, b""])


def _max_restriction(spans: list[tuple[int, int, float]]) -> float:
    """Return the highest restriction among (start word, end word, restriction) spans, ignoring nested spans."""
    max_restriction, max_end = 0.0, 0
    for _, end, restriction in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > max_end:
            max_restriction = max(max_restriction, restriction)
            max_end = end
    return max_restriction


class LicenseScanner:
    """Matches all notice phrases and license tags with a single Aho-Corasick automaton."""

    def __init__(self, notices: Mapping[str, str]):
        self._labels = notices
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, FORMAL_TAG, *INFORMAL_TAGS):
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            self._automaton.add_word(
                _pad_with_spaces(words).decode("latin-1"), (phrase, len(words))
            )
        self._automaton.make_automaton()

    def _matches(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Return (start word, end word, phrase) for every match, including overlapping matches."""
        padded_text = _pad_with_spaces(words).decode("latin-1")
        matches, offset, end_word = [], 0, 0
        for match_end, (phrase, n_words) in self._automaton.iter(padded_text):
            end_word += padded_text.count(" ", offset, match_end)
            offset = match_end
            matches.append((end_word - n_words, end_word, phrase))
        return sorted(matches)

    def scan(self, text: bytes) -> tuple:
        """Scan UTF-8 text and return a row matching ``SCAN_SCHEMA``."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = self._matches(words)
        if not matches:
            return len(words), [], [], [], 0.0

        in_word = np.frombuffer(normalized + b" ", np.uint8) != _SPACE
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        notices = []
        expressions = []
        families = set()
        spans = []
        parse_end = 0
        for start_word, end_word, phrase in matches:
            if label := self._labels.get(phrase):
                notices.append((start_word, phrase, label))
                families.add(label)
                spans.append(
                    (
                        start_word,
                        end_word,
                        RESTRICTIONS.get(label, RESTRICTIONS[UNKNOWN]),
                    )
                )
            elif word_ends[end_word - 1] >= parse_end:
                parse_start = _TAG_SEPARATOR.match(text, word_ends[end_word - 1]).end()
                postfix, parse_end = parse_expression(text, parse_start)
                terms = evaluate_expression(postfix)
                if phrase == FORMAL_TAG or UNKNOWN not in terms.families:
                    expressions.append(
                        (
                            start_word,
                            text[parse_start:parse_end].decode(),
                            terms.restriction,
                        )
                    )
                    families |= terms.families
                    spans.append(
                        (
                            start_word,
                            int(np.searchsorted(word_ends, parse_end, "right")),
                            terms.restriction,
                        )
                    )
        return (
            len(words),
            notices,
            expressions,
            sorted(families),
            _max_restriction(spans),
        )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add license detection columns to each document, without a shuffle.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The added columns are
    ``n_words``; ``notices``, every phrase match with its zero-based word offset; ``expressions``, the evaluated
    expressions that follow a tag such as ``SPDX-License-Identifier:``; ``licenses``, the sorted license families from
    both; and ``restriction``, from 0 (free reuse) to 1 (all rights reserved). The restriction is the maximum over all
    matches, ignoring phrases nested inside a longer phrase or an expression.

    Text with no matches, including null or empty text, gets empty arrays and restriction 0. A formal tag without a
    parsable expression counts as an unknown license. Rows are scanned independently, so duplicates are preserved.
    """
    scanner = WorkerSingleton(docs.sparkSession, LicenseScanner, dict(notices))
    return expand_struct(
        docs, apply_text_udf(lambda text: scanner.get().scan(text), SCAN_SCHEMA)
    )
