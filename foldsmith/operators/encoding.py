"""Ordinal encoding of categorical columns, with codes assigned in order of first appearance.

Small vocabularies are applied as map literals and need no join. Larger ones are kept as lookup tables,
which are broadcast if their measured size allows. Otherwise the most frequent categories are resolved by
a map literal and only the long tail relies on the join, so a hot key cannot cause partition skew.
"""

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.columns import column, name_at, quoted
from foldsmith.operators.ordering import running_total_by_value
from foldsmith.runtime import materialise
from foldsmith.stage import FittedStage, Stage

UNSEEN_CODE = -1
LITERAL_ENTRIES = 512
LITERAL_BYTES = 64 * 1024
BROADCAST_BYTES = 32 * 1024 * 1024
ENTRY_OVERHEAD_BYTES = 32

# Spark map lookups are linear scans, so a vocabulary with more entries than this is split into hash buckets.
PLAIN_MAP_ENTRIES = 8


class Vocabulary(NamedTuple):
    """Size statistics and mode of one column's categories. Null counts as a category but is never the mode."""

    entries: int = 0
    bytes: int = 0
    rows: int = 0
    mode: str | None = None


def category_counts(
    frame: DataFrame, names: Sequence[str], id_column: str
) -> DataFrame:
    """Compute ``(position, category, n, first_id)`` for the given string columns in a single scan."""
    unpivot_sql = f"posexplode(CAST(array({', '.join(map(quoted, names))}) AS ARRAY<STRING>)) AS (position, category)"
    return (
        frame.selectExpr(f"{quoted(id_column)} AS id", unpivot_sql)
        .groupBy("position", "category")
        .agg(F.count("*").alias("n"), F.min("id").alias("first_id"))
    )


class Categories:
    """Category counts for a table's string columns, computed once and reused for imputation and encoding."""

    def __init__(self, frame: DataFrame, names: Sequence[str], id_column: str):
        self.names = list(names)
        self.counts = category_counts(frame, names, id_column)
        self.vocabularies = dict.fromkeys(names, Vocabulary())
        if names:
            self.counts = materialise(self.counts)
            vocabulary_stats = self.counts.groupBy("position").agg(
                F.count("*"),
                F.expr(
                    f"sum(coalesce(octet_length(category), 0) + {ENTRY_OVERHEAD_BYTES})"
                ),
                F.sum("n"),
                F.expr("min(struct(-n, category)) FILTER (WHERE category IS NOT NULL)")[
                    "category"
                ],
            )
            self.vocabularies |= {
                names[row[0]]: Vocabulary(*row[1:])
                for row in vocabulary_stats.collect()
            }

    def code_table(self, fill_values: Mapping[str, str] | None = None) -> DataFrame:
        """Return ``(feature, code, category, first_id, n)``, first replacing nulls with ``fill_values`` if given."""
        counts = self.counts
        if fill_values:
            imputed = F.coalesce(
                "category", name_at(fill_values[name] for name in self.names)
            )
            counts = counts.groupBy("position", imputed.alias("category")).agg(
                F.sum("n").alias("n"), F.min("first_id").alias("first_id")
            )
        max_size = max(
            (vocabulary.entries for vocabulary in self.vocabularies.values()), default=0
        )
        ranked = running_total_by_value(
            counts.withColumn("seen", F.lit(1)),
            ["position"],
            "first_id",
            "seen",
            max_size,
        )
        code = (F.col("seen_running") - 1).cast("int" if max_size < 2**31 else "bigint")
        return ranked.select(
            name_at(self.names).alias("feature"),
            code.alias("code"),
            "category",
            "first_id",
            "n",
        )

    def encoder(self, fill_values: Mapping[str, str] | None = None) -> "EncoderModel":
        if not self.names:
            return EncoderModel({})
        codes = self.code_table(fill_values)
        large_vocabularies = {
            name: vocabulary
            for name, vocabulary in self.vocabularies.items()
            if vocabulary.entries > LITERAL_ENTRIES or vocabulary.bytes > LITERAL_BYTES
        }
        if large_vocabularies:
            codes = materialise(codes)
        codebooks = {name: Codebook() for name in self.names}
        is_literal = ~F.col("feature").isin(list(large_vocabularies))
        for name, vocabulary in large_vocabularies.items():
            is_feature = F.col("feature") == name
            codebooks[name] = Codebook(
                table=codes.where(is_feature),
                broadcast=vocabulary.bytes <= BROADCAST_BYTES,
            )
            if not codebooks[name].broadcast:
                is_literal |= is_feature & (
                    F.col("n") * LITERAL_ENTRIES >= vocabulary.rows
                )
        for row in codes.where(is_literal | F.col("category").isNull()).collect():
            codebooks[row.feature].known[row.category] = row.code
        return EncoderModel(codebooks)


@dataclass
class Codebook:
    """Category-to-code mapping for one column.

    ``known`` holds at most ``LITERAL_ENTRIES`` categories plus null. Any others are looked up in ``table``.
    """

    known: dict[str | None, int] = field(default_factory=dict)
    table: DataFrame | None = None
    broadcast: bool = False

    def known_code(self, value: Column) -> Column:
        """Return the code for ``value`` if it can be resolved without a join, otherwise null."""
        dtype = (
            "int"
            if self.table is None
            else self.table.schema["code"].dataType.simpleString()
        )
        buckets = self._buckets()
        maps = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string, {dtype}>>")
        bucket = (
            (F.crc32(value.cast("string")) % len(buckets)).cast("int")
            if len(buckets) > 1
            else 0
        )
        return F.when(value.isNull(), self.known.get(None, UNSEEN_CODE)).otherwise(
            F.try_element_at(maps[bucket], value)
        )

    def _buckets(self) -> list[dict[str, int]]:
        entries = {
            category: code
            for category, code in self.known.items()
            if category is not None
        }
        buckets = [
            {}
            for _ in range(len(entries) // 2 if len(entries) > PLAIN_MAP_ENTRIES else 1)
        ]
        for category, code in entries.items():
            buckets[zlib.crc32(category.encode()) % len(buckets)][category] = code
        return buckets

    def join_codes(self, frame: DataFrame, name: str) -> DataFrame:
        lookup = self.table.selectExpr("category AS _category", "code AS _code")
        partly_encoded = frame.withColumn("_known", self.known_code(column(name)))
        category_matches = column(name) == F.col("_category")
        if self.broadcast:
            joined = partly_encoded.join(F.broadcast(lookup), category_matches, "left")
        else:
            # Rows that already have a code need no match, so distribute them by row hash to avoid skew.
            row_hash = F.xxhash64(*map(quoted, frame.columns))
            shuffle_key = F.when(
                F.col("_known").isNull(), F.xxhash64(column(name))
            ).otherwise(row_hash)
            joined = partly_encoded.join(
                lookup,
                category_matches & (shuffle_key == F.xxhash64("_category")),
                "left",
            )
        encoded = joined.withColumn(
            name, F.coalesce("_known", "_code", F.lit(UNSEEN_CODE))
        )
        return encoded.drop("_known", "_category", "_code")


@dataclass(eq=False)
class EncoderModel(FittedStage):
    """Replaces categories with their codes, using ``UNSEEN_CODE`` for those not seen during fitting."""

    books: dict[str, Codebook]

    @property
    def shuffles(self) -> bool:
        """Whether any vocabulary is too large to broadcast, so that encoding requires a shuffle."""
        return any(
            codebook.table is not None and not codebook.broadcast
            for codebook in self.books.values()
        )

    def _transform(self, frame: DataFrame) -> DataFrame:
        literal_lookups = {
            name: F.coalesce(codebook.known_code(column(name)), F.lit(UNSEEN_CODE))
            for name, codebook in self.books.items()
            if codebook.table is None
        }
        encoded = frame.withColumns(literal_lookups)
        for name, codebook in self.books.items():
            if codebook.table is not None:
                encoded = codebook.join_codes(encoded, name)
        return encoded


@dataclass(eq=False)
class Encoder(Stage):
    """Assigns codes 0, 1, 2, ... to each string feature's categories, ordered by their lowest row id."""

    def _fit(self, frame: DataFrame) -> EncoderModel:
        return Categories(frame, self.roles.strings(frame), self.roles.id).encoder()
