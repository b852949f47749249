"""Read CSV files with headers into a table of numbered records, and split the records into fields.

Spark's CSV reader supports only one null token, provides no line numbers, matches columns by position, and cannot
split files with multiline fields. Files are therefore read as text, in any number of input splits, and multiline
records are reassembled afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from foldsmith.errors import InvalidDataError
from foldsmith.runtime import materialise, small_table, materialise_as_parquet

# Tokens that are parsed as null (case-sensitive).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BROADCAST_ROWS = 200_000
MAX_COLUMN_ORDERS = 1_000

# Possessive quantifiers keep matching linear in the length of the line.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"({_QUOTED_CONTENT})"'
_FIELD = rf"\G((?:{_QUOTED})?+[^,]*+),"
_ENDS_INSIDE_QUOTES = rf'(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


@dataclass(frozen=True)
class CsvInput:
    """Raw CSV records and headers.

    ``lines(line_id, file_name, line_no, line_text)`` has one row per record. ``headers`` holds line 1 of each file.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: "DataFrame | str | CsvInput",
        multiline: bool = True,
    ) -> "CsvInput":
        """Create an input from a file or folder path, or from a DataFrame of lines with no multiline records."""
        if isinstance(source, DataFrame):
            return cls(source, source.where("line_no = 1"))
        return (
            read_files(spark, source, multiline) if isinstance(source, str) else source
        )

    @cached_property
    def _orders(self) -> list:
        """The distinct headers in order of first appearance, each with its file count and first file name."""
        first_seen_aggs = [
            F.min("line_id").alias("line_id"),
            F.min_by("file_name", "line_id").alias("file_name"),
        ]
        distinct_df = self.headers.groupBy("line_text").agg(
            *first_seen_aggs, F.count("*").alias("n_files")
        )
        if not (
            headers := _with_fields(
                distinct_df.orderBy("line_id").limit(MAX_COLUMN_ORDERS + 1), ()
            ).collect()
        ):
            raise InvalidDataError("The CSV input has no header line")
        if len(headers) > MAX_COLUMN_ORDERS:
            raise InvalidDataError(
                f"The CSV files have over {MAX_COLUMN_ORDERS} different headers"
            )
        for header in headers:
            if "\r" in header.line_text.replace("\r\n", ""):
                raise InvalidDataError(
                    f"The lines of {header.file_name} must end in a line feed"
                )
        return sorted(headers, key=lambda header: header.line_id)

    @property
    def names(self) -> list[str]:
        """The column names of the first file, untrimmed."""
        return self._orders[0].fields

    def records(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the non-empty data records, with ``fields``, ``n_fields`` and ``open_quote`` columns added.

        Missing values become null. Fields are ordered by ``names``, which defaults to the first file's header.
        Raises ``InvalidDataError`` if a file's header has a different set of columns.
        """
        names = list(names or self.names)
        records = _with_fields(
            self.lines.where("line_no > 1 AND line_text != ''"), MISSING_TOKENS
        )
        records = records.withColumn("n_fields", F.size("fields"))
        if not (
            mismatched_headers := [
                header for header in self._orders if header.fields != names
            ]
        ):
            return records
        for header in mismatched_headers:
            if sorted(header.fields) != sorted(set(names)):
                raise InvalidDataError(
                    f"The header of {header.file_name} names {header.fields} instead of {names}"
                )
        mappings = [
            (header.line_text, [header.fields.index(name) for name in names])
            for header in mismatched_headers
        ]
        mappings = small_table(
            records.sparkSession, mappings, "line_text string, positions array<int>"
        )
        file_mappings = self.headers.join(F.broadcast(mappings), "line_text").select(
            "file_name", "positions"
        )
        file_mappings = _broadcast_if_small(
            file_mappings, sum(header.n_files for header in mismatched_headers)
        )
        reordered = F.expr(
            "coalesce(transform(positions, position -> get(fields, position)), fields)"
        )
        return (
            records.join(file_mappings, "file_name", "left")
            .withColumn("fields", reordered)
            .drop("positions")
        )


def read_files(spark: SparkSession, path: str, multiline: bool = True) -> CsvInput:
    """Read a CSV file or folder in a single scan.

    Each record takes the line number of its first line, and ``line_id`` keeps increasing across files.

    With ``multiline``, quoted fields may contain line breaks, and an unclosed quote at the end of a file is an
    error. Otherwise each line is one record, so an unbalanced quote only corrupts its own line.
    """
    text_df = spark.read.text(path, lineSep="\n").select(
        F.expr("_metadata.file_path AS file_name"),
        F.expr("_metadata.file_block_start AS split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
        (
            F.lit(multiline)
            & F.col("value").contains('"')
            & F.col("value").rlike(f"^{_ENDS_INSIDE_QUOTES}")
        ).alias("opens"),
    )
    text_df = materialise_as_parquet(text_df)
    preceding = (Window.unboundedPreceding, -1)
    splits = text_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"),
        F.min("place").alias("first"),
        F.expr("min(IF(opens, place, NULL)) AS first_open"),
    )
    splits, (n_splits, n_open_quote_splits, n_multiline_headers) = (
        _materialise_with_totals(
            splits.withColumns(
                {
                    "before": F.sum("lines").over(
                        Window.orderBy("file_name", "split").rowsBetween(*preceding)
                    ),
                    "in_file": F.sum("lines").over(
                        Window.partitionBy("file_name")
                        .orderBy("split")
                        .rowsBetween(*preceding)
                    ),
                }
            ),
            [
                "count(*)",
                "count(first_open)",
                "count_if(in_file IS NULL AND first_open = first)",
            ],
        )
    )
    offsets = _broadcast_if_small(splits, n_splits)

    def number_lines(df: DataFrame) -> DataFrame:
        return df.join(offsets, ["file_name", "split"]).selectExpr(
            "coalesce(before, 0) + place - first + 1 AS line_id",
            "file_name",
            "coalesce(in_file, 0) + place - first + 1 AS line_no",
            "line_text",
            "opens",
        )

    lines = header_candidates = (
        _merge_multiline_records(number_lines(text_df))
        if n_open_quote_splits
        else number_lines(text_df)
    )
    if not n_multiline_headers:
        header_ids = [
            row.first
            for row in splits.where("in_file IS NULL").take(MAX_COLUMN_ORDERS + 1)
        ]
        header_candidates = number_lines(
            text_df.where(
                F.col("place").isin(header_ids)
                if len(header_ids) <= MAX_COLUMN_ORDERS
                else "split = 0"
            )
        )
    headers = materialise(header_candidates.where("line_no = 1"))
    return CsvInput(_strip_line_endings(lines), _strip_line_endings(headers))


def _materialise_with_totals(
    frame: DataFrame, aggregates: Sequence[str]
) -> tuple[DataFrame, list]:
    """Materialise ``frame`` and compute SQL aggregates over all its rows in the same job."""
    observation = Observation()
    materialised_df = materialise(frame.observe(observation, *map(F.expr, aggregates)))
    return materialised_df, list(observation.get.values())


def _broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(frame) if n_rows <= BROADCAST_ROWS else frame


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    stripped_text = F.expr(
        r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )
    return lines.withColumn("line_text", stripped_text).drop("opens")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row.

    Two flags record whether a line ends inside quotes: ``stays`` if it starts inside them, ``opens`` if it starts
    outside. Each line therefore preserves, toggles or sets the quote state, and the state after any line is given
    by the last value set and the number of toggles since. Only the flags of lines containing quotes are sorted
    per file, and only multiline records are shuffled.
    """
    stays_quoted = F.col("line_text").rlike(
        rf'^{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_ENDS_INSIDE_QUOTES})'
    )
    quote_flags = lines.where(F.col("line_text").contains('"')).select(
        "file_name", "line_id", "opens", stays_quoted.alias("stays")
    )
    window_sql = "OVER (PARTITION BY file_name ORDER BY line_id)"
    quote_states = (
        quote_flags.where("opens OR NOT stays")
        .selectExpr("*", f"sum(int(opens AND NOT stays)) {window_sql} AS swaps")
        .selectExpr(
            "*",
            f"last(IF(opens = stays, int(opens) - swaps, NULL), true) {window_sql} AS setting",
        )
        .selectExpr("*", "(coalesce(setting, 0) + swaps) % 2 = 1 AS inside")
        .selectExpr("*", f"inside != lag(inside, 1, false) {window_sql} AS changes")
    )
    spans = (
        quote_states.where("changes")
        .selectExpr("*", f"lead(line_id) {window_sql} AS last_id")
        .where("inside")
    )
    spans, (unclosed_quote_file, n_span_lines) = _materialise_with_totals(
        spans.select("file_name", "line_id", "last_id"),
        [
            "min(IF(last_id IS NULL, file_name, NULL))",
            "coalesce(sum(last_id - line_id + 1), 0)",
        ],
    )
    if unclosed_quote_file:
        raise InvalidDataError(f"The CSV file {unclosed_quote_file} ends inside quotes")

    span_lines = spans.selectExpr(
        "line_id AS record_id", "explode(sequence(line_id, last_id)) AS line_id"
    )
    tagged_lines = lines.join(
        _broadcast_if_small(span_lines, n_span_lines), "line_id", "left"
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_id", "line_text")))[
        "line_text"
    ]
    merged_df = tagged_lines.where("record_id IS NOT NULL").groupBy(
        "record_id", "file_name"
    )
    merged_df = merged_df.agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines, "\n").alias("line_text"),
    )
    single_line_df = tagged_lines.where("record_id IS NULL").drop("record_id", "opens")
    return single_line_df.unionByName(
        materialise_as_parquet(merged_df.withColumnRenamed("record_id", "line_id"))
    )


def _with_fields(lines: DataFrame, missing_tokens: tuple[str, ...]) -> DataFrame:
    """Add ``fields`` and ``open_quote``. A field counts as quoted only if it starts with a quote that is closed."""
    text = F.col("line_text")
    quoted_pattern = f"(?s)^{_QUOTED}"

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, quoted_pattern, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    def has_unclosed_quote(field: Column) -> Column:
        return field.startswith('"') & ~field.rlike(quoted_pattern)

    raw_fields = F.when(
        text.contains('"'),
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD), 1),
    )
    fields = F.coalesce(F.transform("_with_quotes", unquote), F.split(text, ","))
    return lines.withColumn("_with_quotes", raw_fields).select(
        *lines.columns,
        F.transform(
            fields, lambda field: F.when(~field.isin(*missing_tokens), field)
        ).alias("fields"),
        F.exists("_with_quotes", has_unclosed_quote)
        .eqNullSafe(True)
        .alias("open_quote"),
    )
