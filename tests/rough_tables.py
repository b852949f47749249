"""Build a deliberately corrupted copy of the test tables, with every data quality issue their specs allow.

Each table is written as a directory of Parquet files with shuffled rows. Corruptions include large, sparse IDs,
extra missing values, and a hot key or duplicated record that accounts for a third of a table's rows.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {
    *(
        "row_id",
        "bankrupt",
        "price",
        "filing_id",
        "filed_at",
        "listing_id",
        "listed_at",
        "vec_id",
    ),
    *(
        "score_id",
        "study_id",
        "model",
        "fold",
        "phase",
        "case_id",
        "label",
        "prediction",
        "scored_at",
    ),
    *("actual", "is_log", "entry_id", "run_id", "selector", "logged_at"),
}
UNCORRUPTED_TABLES = ("firm_csv", "home_csv", "runs", "forest_leaves")
CORRUPTED_TABLES = (
    *("firms", "homes", "firm_filings", "home_listings"),
    *("class_scores", "price_scores", "fold_results", "embeddings"),
)


def _replace_column(table: pa.Table, column: str, values) -> pa.Table:
    return table.set_column(
        table.schema.get_field_index(column),
        column,
        pa.array(values, table[column].type),
    )


def _inject_missing_values(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    for column in [
        column for column in table.column_names if column not in NON_NULLABLE_COLUMNS
    ]:
        allows_nan = pa.types.is_floating(table[column].type) and column != "score"
        missing_values = [
            float("nan") if allows_nan and sample < 0.01 else None
            for sample in rng.random(len(table)) * 0.03
        ]
        keep_mask = rng.random(len(table)) >= 0.03
        table = _replace_column(
            table,
            column,
            [
                v if keep else missing
                for v, keep, missing in zip(
                    table[column].to_pylist(), keep_mask, missing_values
                )
            ],
        )
    return table


def _corrupt_table(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    table, n_rows = _inject_missing_values(table, rng), len(table)
    skew_mask = rng.random(n_rows) < 1 / 3
    if table_name in ("class_scores", "price_scores"):
        return _replace_column(
            table, "study_id", np.where(skew_mask, 2**40, table["study_id"].to_numpy())
        )
    if table_name in ("firm_filings", "home_listings", "fold_results"):
        _, first_indices, inverse_indices = np.unique(
            table.column(0), return_index=True, return_inverse=True
        )
        return table.take(first_indices[[*inverse_indices, *[7] * (n_rows // 2)]])
    table = _replace_column(
        table.take(np.where(skew_mask, 7, np.arange(n_rows))),
        table.column_names[0],
        table.column(0),
    )
    if table_name == "firms":
        table = _replace_column(table, "tax_rate", [None] * n_rows)
        table = _replace_column(table, "interest_rate", [0.1] * n_rows)
        table = _replace_column(
            table,
            "dividend_payout",
            [0.25, -0.0, 0.0, 0.07, 0.61, 0.33] + [None] * (n_rows - 6),
        )
    if table_name == "homes":
        table = _replace_column(
            table,
            "deck_area",
            [None] * (n_rows // 2) + list(range(n_rows - n_rows // 2)),
        )
        table = _replace_column(table, "alley", [None] * n_rows)
        table = _replace_column(
            table,
            "roof_style",
            rng.choice(["", " ", "it's", 'a"b\\', "é", "é", "${x}"], n_rows),
        )
    return table


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    rng = np.random.default_rng(5)
    for table_name in (*UNCORRUPTED_TABLES, *CORRUPTED_TABLES):
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name in CORRUPTED_TABLES:
            table = _corrupt_table(table_name, table, rng)
        if table_name != "runs":
            ids = table.column(0).to_numpy()
            table = _replace_column(
                table, table.column_names[0], ids * ids * 1009 + 2**55
            )
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")
    return str(target_dir)
