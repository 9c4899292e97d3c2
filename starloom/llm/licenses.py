"""Detect license statements using prioritized regex rules.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
matching ignores line wrapping, punctuation and comment markers. The rules are defined in
`license_rules.txt`. A keyword prefilter selects the rules to run on each text, usually none.
"""

import functools
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starloom.errors import ConfigurationError
from starloom.llm.columns import with_struct_fields

# Confidence of each rule kind as a percentage, also used as its priority.
PRIORITIES = {
    "denial": 100,
    "tag": 99,
    "text": 95,
    "notice": 90,
    "address": 85,
    "name": 75,
    "family": 50,
    "phrase": 40,
    "hint": 10,
}

_PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(?:version |ver |v ?)?",
    "<under>": (
        "(?:licen[sc]ed|released|distributed|available) under(?: the terms of)?(?: the| an?)?"
    ),
    "<gap>": r"(?: \S+){0,12}?",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "<cc>": "(?:cc|creative commons) (?:by|attribution)",
    "<nc>": "(?:nc|non ?commercial)",
    "<nd>": "(?:nd|no ?deriv(?:atives|ative works|s))",
    "<sa>": "(?:sa|share ?alike)",
}
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(256)
).lower()
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "priority": pa.int32(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class Rule(NamedTuple):
    """A license detection rule. Its pattern matches whole words, each preceded by one space."""

    label: str
    kind: str
    keywords: tuple[bytes, ...]
    pattern: bytes


class _Match(NamedTuple):
    start: int
    stop: int
    priority: int
    rule: int


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format documented in `license_rules.txt`."""
    rules = []
    for line in text.splitlines():
        if not line.strip() or line.startswith("#"):
            continue
        parts = line.strip().split(maxsplit=3)
        if len(parts) < 4 or parts[1] not in PRIORITIES:
            raise ConfigurationError(f"not a license rule: {line!r}")
        label, kind, keywords, pattern = parts
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        whole_word_pattern = f" (?:{pattern})(?= )".encode()
        rules.append(
            Rule(label, kind, tuple(keywords.encode().split(b",")), whole_word_pattern)
        )
    return tuple(rules)


@functools.cache
def standard_rules() -> tuple[Rule, ...]:
    """Load the rules bundled with the library."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add `n_words`, all `detections`, the sorted unsuppressed `licenses` and a `score` (0 to 1).

    Each detection has its rule's `label`, `kind` and `priority`, and spans the words from `start`
    to `stop` (exclusive). It is `suppressed` if it is contained in another of equal or higher
    priority, or overlaps an unsuppressed one of higher priority. Exact ties go to the earlier rule.
    `score` is the highest confidence among unsuppressed detections, excluding denials. Null and
    empty texts have no words and score 0.
    """
    scanner = _Scanner(standard_rules() if rules is None else rules)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text.as_py() or b"") for text in texts.cast("binary")],
            _SCAN_RESULT_TYPE,
        )

    # Mark the UDF nondeterministic so Catalyst does not rerun it for every filter on its result.
    scan_udf = F.arrow_udf(
        scan, from_arrow_type(_SCAN_RESULT_TYPE)
    ).asNondeterministic()
    accepted = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & (detection.kind != "denial"),
    )
    return with_struct_fields(docs, scan_udf("text")).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(accepted["label"])),
            "score": F.zeroifnull(F.array_max(accepted["priority"])) / 100,
        }
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the detections, ordered by position."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        candidate_ids = {
            rule_id
            for word in self._keywords.intersection(words)
            for rule_id in self._gated[word]
        }
        if not candidate_ids:
            return len(words), []
        normalized_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(normalized_text, np.uint8) == 0x20)
        matches = sorted(
            _Match(
                *space_offsets.searchsorted(match.span()).tolist(),
                PRIORITIES[rule.kind],
                rule_id,
            )
            for rule_id, rule in (
                (rule_id, self._rules[rule_id]) for rule_id in candidate_ids
            )
            for match in re.finditer(rule.pattern, normalized_text)
        )
        accepted = _resolve_overlaps(matches)
        return len(words), [
            (
                *self._rules[match.rule][:2],
                match.priority,
                *match[:2],
                match not in accepted,
            )
            for match in matches
        ]


def _resolve_overlaps(matches: list[_Match]) -> set[_Match]:
    """Return the unsuppressed matches, preferring higher priority and then longer matches."""
    accepted = set()
    max_stop_by_pos: dict[int, int] = defaultdict(int)
    priority_by_pos: dict[int, int] = {}
    for match in sorted(matches, key=lambda m: (-m.priority, m.start - m.stop, m.rule)):
        positions = range(match.start, match.stop)
        is_contained = max_stop_by_pos[match.start] >= match.stop
        is_outranked = any(
            priority_by_pos.get(pos, 0) > match.priority for pos in positions
        )
        for pos in positions:
            max_stop_by_pos[pos] = max(max_stop_by_pos[pos], match.stop)
        if not is_contained and not is_outranked:
            accepted.add(match)
            priority_by_pos.update(dict.fromkeys(positions, match.priority))
    return accepted
