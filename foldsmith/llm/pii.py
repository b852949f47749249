"""Detection and redaction of personally identifiable information (PII).

====== ==========================================================================
email  a local part, an at-sign and a domain with at least two labels
ip     four dot-separated octets, each at most 255
card   12 to 19 digits that pass the Luhn check, with single spaces or hyphens
phone  a plus sign and 9 to 15 digits, with spaces, parentheses, dots or hyphens
url    a URL with credentials, a user profile path or an identifying parameter
other  ``iban``, ``account``, ``ssn``, ``secret``: a valid value after a keyword
====== ==========================================================================

Spans of the same kind are leftmost, non-overlapping matches; a candidate that fails validation is not searched for
a shorter match. Spans of different kinds may overlap.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.batches import sanitized_text, with_batch_columns
from foldsmith.llm.pii_parsers import build_anchor_automaton, find_spans


def find_pii(docs: DataFrame) -> DataFrame:
    """Append ``spans``: the kind, start and exclusive end of each match, in code points. Null texts have no matches."""

    def detect_batch(texts: pa.Array) -> list:
        automaton = build_anchor_automaton()
        return [[find_spans(text, automaton) for text in texts.to_pylist()]]

    return with_batch_columns(
        docs,
        detect_batch,
        "spans array<struct<kind: string, start: int, end: int>>",
        sanitized_text(),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping matches are merged and take the kind of the first match. Null texts remain null.
    """

    def redact_batch(texts: pa.Array) -> list:
        automaton = build_anchor_automaton()
        return [
            [
                _mask_spans(text, find_spans(text, automaton))
                for text in texts.to_pylist()
            ]
        ]

    masked = with_batch_columns(
        docs.select("text", F.struct("*").alias("row")),
        redact_batch,
        "masked string",
        sanitized_text(),
    )
    return masked.select(
        F.col("row").withField("text", F.coalesce("masked", "text")).alias("row")
    ).select("row.*")


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str | None:
    """Return the masked text, or None if there are no spans, to avoid serializing unchanged text back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
