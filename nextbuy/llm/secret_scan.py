"""Detect and redact secrets using known regex patterns and a ``RandomnessModel`` for random-looking strings."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from nextbuy.llm.randomness import CHARACTER_PATTERN, RandomnessModel
from nextbuy.llm.workers import apply_text_udf

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
SECRET_KINDS = (*PATTERNS, RANDOM)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by matching ``PATTERNS`` and scoring every run of at least ``min_length`` key characters.

    A run is flagged if its log-likelihood ratio is at least ``threshold``. The default requires odds of about 3000 to 1
    because ordinary long words and identifiers far outnumber secrets.
    """

    model: RandomnessModel
    min_length: int = 16
    threshold: float = 8.0

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for every finding, sorted by start and then in ``SECRET_KINDS`` order."""
        findings = [
            (kind, *match.span())
            for kind, (pattern, group, min_group_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_group_length
        ]
        for candidate in re.finditer(
            f"{CHARACTER_PATTERN}{{{self.min_length},}}", text
        ):
            if self.model.log_likelihood_ratio(candidate[0]) >= self.threshold:
                findings.append((RANDOM, *candidate.span()))
        return sorted(findings, key=lambda span: span[1])


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column: an array of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive).

    Findings of the same kind never overlap, but several kinds may match the same secret. An ``assign`` finding covers
    both the name and the value. Null or empty text yields an empty array, and duplicate rows are preserved. No shuffle
    is required.
    """
    spans = apply_text_udf(
        lambda text: scanner.spans(text.decode()),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each finding in ``text`` with ``placeholder``, merging overlapping findings into one.

    All rows and columns are preserved. Text with no findings, including null text, is left unchanged.
    """

    def redact(utf8: bytes) -> str | None:
        text = utf8.decode()
        clean_segments, redacted_end = [], 0
        for _, start, end in scanner.spans(text):
            if start >= redacted_end:
                clean_segments.append(text[redacted_end:start])
            redacted_end = max(redacted_end, end)
        return (
            placeholder.join([*clean_segments, text[redacted_end:]])
            if clean_segments
            else None
        )

    return docs.withColumn("text", coalesce(apply_text_udf(redact, "string"), "text"))
