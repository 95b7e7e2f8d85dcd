"""Fuzzy search for short license notices.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one seed exactly.
An Aho-Corasick automaton finds all seeds in a single pass over a text, and only a small window around each
hit is verified with the ``regex`` library's fuzzy matcher. The scan is map-only and needs no shuffle.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chalkline.llm.frames import sanitize_text


class Notice(NamedTuple):
    """A phrase to search for, its license label, and the maximum edit distance of a match."""

    phrase: str
    label: str
    max_edits: int = 0


# Names and standard phrases of common licenses. Short phrases must match exactly.
NOTICES = (
    Notice("all rights reserved", "reserved", 2),
    Notice("alle rechte vorbehalten", "reserved", 2),
    Notice("todos los derechos reservados", "reserved", 3),
    Notice("tous droits réservés", "reserved", 2),
    Notice("apache license", "apache", 1),
    Notice("bsd license", "bsd"),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("cc by", "cc-by"),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc0 1 0", "cc0"),
    Notice("general public license", "gpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("gnu free documentation license", "gfdl", 3),
    Notice("mit license", "mit"),
    Notice("under the mit license", "mit", 1),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("released into the public domain", "public-domain", 3),
)

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SCAN_SCHEMA = """struct<n_words: long, notices: array<struct<
    word: long, phrase: string, label: string, edits: int, similarity: double, start: long, end: long>>>"""


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all matches within each notice's maximum edit distance.

    Words are runs of ASCII letters, digits and non-ASCII characters. They are compared with A-Z lowercased
    and one space between them, and a match covers whole words. Each match has the zero-based index of its
    first ``word``, its ``phrase`` and ``label``, the number of ``edits``, the resulting ``similarity``, and
    its span ``text[start:end]`` in code points. Matches are ordered by word, then phrase. Null and empty
    texts have no words and no notices; duplicate rows are scanned independently.
    """
    notices = [
        notice._replace(phrase=_normalize_text(notice.phrase).strip())
        for notice in notices
    ]
    for notice in notices:
        if not 0 <= notice.max_edits < len(notice.phrase) / 2:
            raise ValueError(
                f"{notice.phrase!r} is too short for {notice.max_edits} edits"
            )
    scan_type = DataType.fromDDL(_SCAN_SCHEMA)

    @arrow_udf(scan_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _NoticeFinder(notices)
        for texts in batches:
            yield pa.array(
                [finder.scan(text.as_py()) for text in texts], to_arrow_type(scan_type)
            )

    scan_result = scan(sanitize_text(text_column))
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "notices": scan_result["notices"]}
    )


def _normalize_text(text: str) -> str:
    """Return the text's words with A-Z lowercased and a single space before and after each."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class _NoticeFinder:
    """The seed automaton and fuzzy matchers for a list of notices."""

    def __init__(self, notices: Sequence[Notice]):
        locations_by_seed = defaultdict(list)
        for notice in notices:
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                locations_by_seed[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()
        self._matchers = {
            notice: [
                regex.compile(
                    rf"(?<= )(?! )(?:{regex.escape(notice.phrase)}){{e<={edits}}}(?<! )(?= )"
                )
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        }

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return a text's word count and notice matches."""
        normalized = _normalize_text(text)
        matches, word_index, prev_start = [], -1, 0
        for start, notice, end, edits in self._matches(normalized):
            word_index, prev_start = (
                word_index + normalized.count(" ", prev_start, start),
                start,
            )
            matches.append(
                (
                    word_index,
                    word_index + normalized.count(" ", start, end),
                    notice,
                    edits,
                )
            )
        boundary_indices = {
            word_index for first, last, *_ in matches for word_index in (first, last)
        }
        words = enumerate(
            islice(_WORD_PATTERN.finditer(text), max(boundary_indices, default=-1) + 1)
        )
        spans = {
            word_index: match.span()
            for word_index, match in words
            if word_index in boundary_indices
        }
        return normalized.count(" ") - 1, [
            (
                first,
                phrase,
                label,
                edits,
                1 - edits / len(phrase),
                spans[first][0],
                spans[last][1],
            )
            for first, last, (phrase, label, _), edits in matches
        ]

    def _matches(self, normalized: str) -> list[tuple[int, Notice, int, int]]:
        """Verify each seed hit, keeping the match with the fewest edits per start offset and notice."""
        hits = self._seeds.iter(normalized) if self._matchers else ()
        candidates = {
            (notice, last_index + 1 - end)
            for last_index, locations in hits
            for notice, end in locations
        }
        best_matches = {}
        for notice, expected_start in candidates:
            window_start = max(0, expected_start - notice.max_edits - 1)
            window = normalized[
                window_start : expected_start
                + len(notice.phrase)
                + notice.max_edits
                + 1
            ]
            for edits, matcher in enumerate(self._matchers[notice]):
                if match := matcher.search(window):
                    key = (window_start + match.start(), notice)
                    edits_and_end = (edits, window_start + match.end())
                    best_matches[key] = min(
                        edits_and_end, best_matches.get(key, edits_and_end)
                    )
                    break
        return sorted(
            (start, notice, end, edits)
            for (start, notice), (edits, end) in best_matches.items()
        )
