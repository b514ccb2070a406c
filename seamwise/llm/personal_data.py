"""Detect and redact personal data (PII).

Candidate spans are matched by a regular expression, validated, and scored using the surrounding words.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm import checksums
from seamwise.llm.workers import apply_in_slices, sanitize_text

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, score: DOUBLE>>"
MIN_SCORE = 0.5

CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order release sample serial sku tracking version".split()
)

_WORD = regex.compile(r"\b\p{L}++\b")
_SLICE_BYTES = 2**22


class Span(NamedTuple):
    """A PII match. Offsets are zero-based code point positions, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    trigger: RE2 prefilter that skips most texts outside Python. Must match every text that `pattern` matches.
    pattern: regular expression that finds leftmost, non-overlapping candidate spans.
    score: base score of a validated span, before context adjustment.
    supporting_words: context words that boost the score when any appears nearby.
    shrinks: whether to retry an invalid span without its last group, which may be an unrelated trailing word.
    """

    kind: str
    trigger: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    supporting_words: str
    shrinks: bool = False

    def find(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            candidate = match[0]
            while candidate and not self.is_valid(candidate):
                candidate = candidate.rpartition(" ")[0] if self.shrinks else ""
            if candidate:
                start = match.start()
                end = match.start() + len(candidate)
                yield Span(
                    self.kind, start, end, self._score_in_context(text, start, end)
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD.findall(context.lower()))
        has_boost = not words.isdisjoint(self.supporting_words.split())
        has_penalty = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                1.0,
                max(
                    0.0,
                    self.score
                    + CONTEXT_BOOST * has_boost
                    - CONTEXT_PENALTY * has_penalty,
                ),
            ),
            6,
        )


_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_HOST_WORDS = "address client host ip login server"

# These recognizers need no supporting context and never score below MIN_SCORE. Their lookbehinds don't affect results.
# They only skip start positions that cannot match, which keeps the search linear on long runs of letters or digits.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=bool,
        score=0.85,
        supporting_words="contact correo courriel email kontakt mail write",
    ),
    Recognizer(
        "ip",
        trigger=r"\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_valid=checksums.is_ipv4,
        score=0.7,
        supporting_words=_HOST_WORDS,
    ),
    Recognizer(
        "card",
        trigger=r"[0-9]([ -]?[0-9]){12}",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        is_valid=checksums.is_card_number,
        score=0.8,
        supporting_words="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=checksums.is_phone_number,
        score=0.7,
        supporting_words=_PHONE_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        trigger=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_valid=checksums.is_iban,
        score=0.85,
        supporting_words="account bank compte cuenta iban konto transfer",
        shrinks=True,
    ),
    Recognizer(
        "ipv6",
        trigger=r":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        is_valid=checksums.is_ipv6,
        score=0.6,
        supporting_words=_HOST_WORDS,
    ),
    Recognizer(
        "spanish_id",
        trigger=r"[0-9]{8}",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        is_valid=checksums.is_spanish_id,
        score=0.55,
        supporting_words="dni documento identidad nif",
    ),
    Recognizer(
        "ssn",
        trigger=r"-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=checksums.is_social_security_number,
        score=0.5,
        supporting_words="security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        trigger=r"[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        is_valid=checksums.is_phone_number,
        score=0.4,
        supporting_words=_PHONE_WORDS,
    ),
    Recognizer(
        "bank_routing",
        trigger=r"[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        is_valid=checksums.is_routing_number,
        score=0.25,
        supporting_words="aba bank routing",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `personal_data`: the spans in `text` scoring at least `min_score`, ordered by recognizer and start offset.

    Spans of different kinds may overlap. No shuffle is required. Each row is scanned independently and in full,
    including duplicates. Null and empty texts produce no spans, and an empty input produces an empty output. Other
    columns are preserved, but an existing `personal_data` column is overwritten.
    """
    finder = SpanFinder(tuple(recognizers), min_score)
    spans = apply_in_slices(
        documents.sparkSession,
        finder.spans,
        sanitize_text("text"),
        SPANS_TYPE,
        _SLICE_BYTES,
    )
    return documents.withColumn("personal_data", spans)


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder, using the kind of the earliest span (the longest on a tie).
    Texts without spans, including nulls, and all other columns are unchanged.
    """
    finder = SpanFinder(tuple(recognizers), min_score)
    redacted = apply_in_slices(
        documents.sparkSession,
        finder.redactions,
        sanitize_text("text"),
        "STRING",
        _SLICE_BYTES,
    )
    return documents.withColumn("text", F.coalesce(redacted, "text"))


@dataclass(frozen=True)
class SpanFinder:
    """Applies recognizers to a batch of texts."""

    recognizers: tuple[Recognizer, ...] = RECOGNIZERS
    min_score: float = MIN_SCORE

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        results = [[] for _ in range(len(texts))]
        candidate_rows = _find_matching_indices(
            texts, "|".join(recognizer.trigger for recognizer in self.recognizers)
        )
        candidate_texts = texts.take(candidate_rows)
        for recognizer in self.recognizers:
            for row in candidate_rows[
                _find_matching_indices(candidate_texts, recognizer.trigger)
            ]:
                results[row] += [
                    span
                    for span in recognizer.find(texts[row].as_py())
                    if span.score >= self.min_score
                ]
        return results

    def redactions(self, texts: pa.Array) -> list[str | None]:
        """Return the redacted texts, using None for unchanged ones to avoid serialising them back to the JVM."""
        return [
            _redact(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(self.spans(texts))
        ]


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
