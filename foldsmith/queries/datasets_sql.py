"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from collections.abc import Iterable, Sequence

from foldsmith.queries.datasets import FIRMS, HOMES

HOME_NUMERIC_COLUMNS = [
    name for name, dtype in HOMES.types.items() if dtype != "string"
]
HOME_STRING_COLUMNS = [name for name, dtype in HOMES.types.items() if dtype == "string"]


def number(name: str) -> str:
    return f"IF(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"


def format_columns(template: str, columns: Iterable[str]) -> str:
    """Substitute each column name into ``template`` and join the results with commas."""
    return ", ".join(template.replace("{}", name) for name in columns)


def cells(
    table: str, id_cols: str, value_cols: Sequence[str], numeric: bool = True
) -> str:
    """Build a subquery that unpivots columns into ``(feature, pos, value)`` rows, with null for missing values."""
    values = ", ".join(map(number, value_cols) if numeric else value_cols)
    return f"""(
        SELECT {id_cols}, unnest({list(value_cols)}) AS feature, unnest(range({len(value_cols)})) AS pos, unnest([{values}]) AS value
        FROM {table}
    )"""


def pivot_aggregates(columns: Iterable[str], dtype: str = "DOUBLE") -> str:
    """Build aggregate expressions that pivot ``(feature, value)`` rows back into columns."""
    return format_columns(
        f"max(value) FILTER (feature = '{{}}')::{dtype} AS {{}}", columns
    )


FIRM_STATISTICS = f"""
    firm_cells AS {cells("firms", "row_id, bankrupt", FIRMS.features)},
    firm_stats AS (
        SELECT feature, pos, count(*) AS n_rows, count(value) AS n, min(value) AS lo, max(value) AS hi,
               avg(value) AS mean, IF(lo = hi, 0, stddev_pop(value)) AS deviation,
               CASE WHEN n < 2 THEN NULL WHEN lo = hi THEN 0 ELSE var_samp(value) END AS variance,
               list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted
        FROM firm_cells GROUP BY feature, pos
    ),
    firm_quartiles AS (
        SELECT * EXCLUDE (sorted),
               [sorted[floor(i)::INT + 1] + (sorted[ceil(i)::INT + 1] - sorted[floor(i)::INT + 1]) * (i - floor(i))
                FOR i IN [(n - 1) / 4, (n - 1) / 2, 3 * (n - 1) / 4]] AS q
        FROM firm_stats
    ),
    firm_marked AS (
        SELECT *, abs(value - mean) > 3 * deviation AND lo < hi AS z_out,
               value < q[1] - 1.5 * (q[3] - q[1]) OR value > q[3] + 1.5 * (q[3] - q[1]) AS iqr_out
        FROM firm_cells JOIN firm_quartiles USING (feature, pos)
    ),
    firm_flags AS (
        SELECT row_id, bankrupt, coalesce(bool_or(z_out), false) AS z_outlier,
               coalesce(bool_or(iqr_out), false) AS iqr_outlier
        FROM firm_marked GROUP BY ALL
    )
"""

HOME_FILL_RULES = f"""
    home_numbers AS {cells("homes", "row_id, price", HOME_NUMERIC_COLUMNS)},
    home_strings AS {cells("homes", "row_id, price", HOME_STRING_COLUMNS, numeric=False)},
    number_rules AS (
        SELECT feature, avg((value IS NULL)::INT) AS missing_share, missing_share > 0.5 AS dropped,
               IF(dropped, NULL, median(value)) AS median_fill, IF(dropped, NULL, avg(value)) AS mean_fill
        FROM home_numbers GROUP BY feature
    ),
    string_rules AS (
        SELECT feature, coalesce(sum(n) FILTER (value IS NULL), 0) / sum(n) AS missing_share,
               missing_share > 0.5 AS dropped,
               IF(dropped, NULL, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL)) AS mode_fill
        FROM (SELECT feature, value, count(*) AS n FROM home_strings GROUP BY ALL) GROUP BY feature
    )
"""

CLEAN_HOMES = f"""
    {HOME_FILL_RULES},
    filled_strings AS (
        SELECT row_id, price, feature, min(row_id) OVER (PARTITION BY feature, coalesce(value, mode_fill)) AS first_id
        FROM home_strings JOIN string_rules USING (feature) WHERE NOT dropped AND feature != 'utilities'
    ),
    clean_homes AS (
        SELECT row_id, price, feature, coalesce(value, median_fill) AS value
        FROM home_numbers JOIN number_rules USING (feature) WHERE NOT dropped
        UNION ALL
        SELECT row_id, price, feature, dense_rank() OVER (PARTITION BY feature ORDER BY first_id) - 1
        FROM filled_strings
    )
"""
