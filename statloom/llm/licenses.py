"""Detect license notices in documents and score how much they restrict reuse.

An Aho-Corasick automaton matches all notice phrases and SPDX identifier tags in a single pass over a text's words.
Tag values, such as "(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0", and phrases joined by "or" in
the text are combined into one expression, which is evaluated with a shunting-yard parser. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from statloom.functions.columns import as_column

# Maps each notice phrase, normalized to lowercase words, to its license label.
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Restriction score per label, from 0 (unrestricted) to 1 (no reuse). SPDX identifiers resolve by longest prefix match,
# so "GPL-3.0-or-later" maps to "gpl". An unmatched identifier becomes its own label and is scored as "unknown".
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "wtfpl": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache-2": 0.1,
    "bsl-1": 0.1,
    "zlib": 0.1,
    "ncsa": 0.1,
    "postgresql": 0.1,
    "psf-2": 0.1,
    "cc-by": 0.1,
    "mpl": 0.4,
    "epl": 0.4,
    "cddl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.6,
    "gpl": 0.6,
    "eupl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    "unknown": 0.9,
    "all-rights-reserved": 1.0,
}
UNKNOWN = "unknown"
_RESERVED = "all-rights-reserved"
# A license exception, such as a linking exception, turns strong copyleft into weak copyleft.
_EXCEPTION_LICENSE_MAP = {"gpl": "lgpl", "agpl": "lgpl"}

SCAN_SCHEMA = """
    n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, labels array<string>,
    expression string, restriction double
"""
_CHOICE_GAP = 8
_SPDX_TAG = "spdx license identifier"
_SPDX_TAG_PATTERN = re.compile(
    r"(?<![^\W_])spdx[\W_]+license[\W_]+identifier(?![^\W_])(?=[ \t:=\"']*([\w.+() \t-]*))",
    re.A,
)
_TOKEN = re.compile(r"[()]|[^\s()]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix notation. WITH has the highest precedence, then AND, then OR."""
    output, operators, expects_operand = [], [], True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"Unexpected {token!r} in a licence expression.")
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                raise ValueError("A bracket closes that was never opened.")
            operators.pop()
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
        else:
            output.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in operators:
        raise ValueError("The licence expression is incomplete.")
    return output + operators[::-1]


def _resolve_license_label(identifier: str, restrictions: Mapping[str, float]) -> str:
    families = [
        name
        for name in restrictions
        if f"{identifier}-".startswith((f"{name}-", f"{name}.", f"{name}+"))
    ]
    return max(families, key=len, default=identifier)


def _tokens(expression: str) -> list[str]:
    return _TOKEN.findall(expression.lower())


def evaluate_expression(
    expression: str, restrictions: Mapping[str, float] = RESTRICTION_SCORES
) -> tuple[float, set[str]]:
    """Return an expression's restriction score and labels. OR takes the minimum score; AND takes the maximum."""
    stack, labels = [], set()

    def score_operand(operand: str | float, has_exception: bool = False) -> float:
        if isinstance(operand, str):
            labels.add(label := _resolve_license_label(operand, restrictions))
            label = _EXCEPTION_LICENSE_MAP.get(label, label) if has_exception else label
            return float(restrictions.get(label, restrictions.get(UNKNOWN, 1.0)))
        return operand

    for token in to_postfix(_tokens(expression)):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    score_operand(left), score_operand(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(score_operand(left, has_exception=True))
        else:
            raise ValueError("WITH joins one licence to one exception.")
    return score_operand(stack.pop()), labels


def _split_words(lowered: bytes) -> list[bytes]:
    return lowered.translate(_WORD_BYTE_TABLE).split()


def _join_padded(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that phrases only match on word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _extract_leading_expression(line: str) -> str:
    """Truncate a line at the first non-operator token that follows a complete expression."""
    depth, is_complete = 0, False
    for token in _TOKEN.finditer(line):
        if is_complete and token[0] not in _PRECEDENCE:
            return line[: token.start()]
        depth += (token[0] == "(") - (token[0] == ")")
        is_complete = depth == 0 and token[0] not in _PRECEDENCE
    return line


def _iter_spdx_expressions(lowered: bytes) -> Iterator[str]:
    """Yield each SPDX tag's expression. Non-ASCII bytes are word characters, so they are replaced with a letter."""
    ascii_text = lowered.decode("ascii", "replace").replace("\ufffd", "Z")
    return (
        _extract_leading_expression(match[1]).rstrip(" \t.-")
        for match in _SPDX_TAG_PATTERN.finditer(ascii_text)
    )


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, restrictions: Mapping[str, float]
) -> dict:
    lowered = text.lower()
    words = _split_words(lowered)
    padded, tag_values = _join_padded(words), None
    notices, clauses, position, end_word = [], [], 0, 0
    for end, (phrase, label, length) in automaton.iter(padded):
        prev_end = end_word
        end_word = end_word + padded.count(" ", position, end)
        position = end
        start_word, term, labels = end_word - length, label, [label]
        if phrase == _SPDX_TAG:
            tag_values = tag_values or _iter_spdx_expressions(lowered)
            term = " ".join(next(tag_values).split())
            try:
                labels = sorted(evaluate_expression(term, restrictions)[1])
            except ValueError:
                term, labels = UNKNOWN, [UNKNOWN]
        # "under A or, at your option, under B" forms an OR clause. Tags and more distant phrases are combined with AND.
        follows_phrase = (
            notices
            and _SPDX_TAG not in (phrase, notices[-1]["phrase"])
            and start_word - prev_end <= _CHOICE_GAP
        )
        if not (follows_phrase and b"or" in words[prev_end:start_word]):
            clauses.append({})
        notices += [
            {"word": start_word, "phrase": phrase, "label": label} for label in labels
        ]
        clauses[-1][f"({term})" if " " in term else term] = None
    if any(
        restrictions.get(notice["label"], 1.0) < restrictions.get(UNKNOWN, 1.0)
        for notice in notices
    ):
        # "All rights reserved" is boilerplate in license headers and is overridden by the license grant.
        clauses = [terms for terms in clauses if list(terms) != [_RESERVED]]
    clause_exprs = (
        f"({' or '.join(terms)})" if len(terms) > 1 else next(iter(terms))
        for terms in clauses
    )
    expression = " and ".join(dict.fromkeys(clause_exprs)) or None
    return {
        "n_words": len(words),
        "notices": notices,
        "labels": sorted({notice["label"] for notice in notices}),
        "expression": expression,
        "restriction": (
            evaluate_expression(expression, restrictions)[0] if expression else 0.0
        ),
    }


def license_scan(
    text: Column | str,
    notices: Mapping[str, str] = NOTICE_PHRASES,
    restrictions: Mapping[str, float] = RESTRICTION_SCORES,
) -> Column:
    """Return a struct column of license scan results. See `scan_licenses` for the fields."""
    schema = StructType.fromDDL(SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, _SPDX_TAG: UNKNOWN}.items():
            words = _split_words(phrase.encode().lower())
            automaton.add_word(_join_padded(words), (phrase, label, len(words)))
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [
                    _scan_text(text.as_py() or b"", automaton, restrictions)
                    for text in texts
                ],
                arrow_type,
            )

    return scan.asNondeterministic()(as_column(text).cast("binary"))


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICE_PHRASES,
    restrictions: Mapping[str, float] = RESTRICTION_SCORES,
) -> DataFrame:
    """Scan `docs` (doc_id, text) for licenses. A word is a run of ASCII letters, digits and non-ASCII characters.

    Returns doc_id, n_words, notices (zero-based word offset, phrase and label of each match), labels (distinct,
    sorted), expression (all notices combined into one license expression) and restriction (its score, from 0 to 1).

    Each input row produces one output row, including duplicates and null ids. Other columns are ignored. Texts without
    a notice, including null or empty ones, get a null expression and restriction 0, which only means that no notice was
    detected. Text after a tag's expression is not part of its value. Malformed values are labeled "unknown"; unlisted
    licenses keep their identifier as the label and are scored as unknown. If a known license is granted, "all rights
    reserved" stays in the labels but is dropped from the expression. Long texts are scanned in full, in linear time and
    memory. Empty input produces an empty result.
    """
    return docs.select(
        "doc_id", license_scan("text", notices, restrictions).alias("scan")
    ).select("doc_id", "scan.*")
