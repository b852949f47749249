"""Small test corpora. All text is synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  two\n\n spaces ,\ttabs\r\nand a tail  ",
    "naïve café  　 日本語のテキスト 🙂🙂 \x00\x1f end",
    "before <|endoftext|>  <|endoftext|> <s> after </s>",
    "a" * 3000,
    "1234567890" * 40,
    "very long text, " * 40_000,
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "id",
    "ids",
    "score",
    "spans",
    "row",
    "size",
    "key",
    "words",
    "n_tokens",
    "lang_pred",
    "start",
    "first",
)


def documents(spark: SparkSession, rows: dict | list, partitions: int = 3) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' column names."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(pairs), pa.string())
    )
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(partitions)


def with_edge_case_rows(texts: list) -> tuple[dict, list]:
    """Return ``texts`` plus edge cases, both keyed by ID and as rows that also include duplicate and null IDs."""
    texts_by_id = {
        (i - 5) * 2**33: text
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5]])
    }
    first_row = next(iter(texts_by_id.items()))
    return texts_by_id, [
        *texts_by_id.items(),
        first_row,
        (first_row[0], None),
        (None, first_row[1]),
    ]


class TextGenerator:
    """Generate random text from a vocabulary large enough to avoid accidental duplicate phrases."""

    def __init__(self, seed: int) -> None:
        self.random = np.random.default_rng(seed)

    def text(self, n_words: int) -> str:
        return " ".join(
            f"w{word_id:x}" for word_id in self.random.integers(1 << 24, size=n_words)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.integers(len(words), size=n_edits):
            words[index] = self.text(1)
        return " ".join(words)
