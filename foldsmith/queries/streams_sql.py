"""DuckDB reference SQL for the final results of the streaming queries."""

from foldsmith.queries.datasets import FIRMS
from foldsmith.queries.datasets_sql import HOME_NUMERIC_COLUMNS, cells
from foldsmith.queries.predictions_sql import ACCURACY, CONFUSION_COUNTS, ERROR_RATES
from foldsmith.queries.runs_sql import CURRENT_ENTRIES

LISTING_PRICES = f"""
    WITH medians AS (SELECT feature, median(value) AS fill FROM {cells("homes", "row_id", HOME_NUMERIC_COLUMNS)} GROUP BY ALL),
    filled AS (
        SELECT listing_id, listed_at, feature, coalesce(value, fill) AS value
        FROM {cells("(SELECT DISTINCT * FROM home_listings)", "listing_id, listed_at", HOME_NUMERIC_COLUMNS)}
        JOIN medians USING (feature)
    ),
    tests AS (
        SELECT leaf_id, leaf_value, len(conditions) AS needed, unnest(conditions, recursive := true) FROM forest_leaves
    ),
    reached AS (
        SELECT listing_id, listed_at, leaf_value FROM filled JOIN tests USING (feature)
        WHERE coalesce(low < value, true) AND coalesce(value <= high, true)
        GROUP BY listing_id, listed_at, leaf_id, leaf_value, needed HAVING count(*) = needed
    )
    SELECT *, exp(log_prediction) AS predicted_price
    FROM (
        SELECT listing_id, listed_at,
               sum(leaf_value) / (SELECT count(DISTINCT tree_no) FROM forest_leaves) AS log_prediction
        FROM reached GROUP BY listing_id, listed_at
    )
"""

DAILY_FILING_QUALITY = f"""
    SELECT make_timestamp(epoch_us(filed_at))::DATE AS day, feature, count(*) AS n_filings,
           count(*) - count(value) AS n_missing, count(*) FILTER (isinf(value)) AS n_infinite,
           min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
    FROM {cells("(SELECT DISTINCT * FROM firm_filings)", "filed_at", FIRMS.features)} GROUP BY ALL
"""

DAILY_ERROR_RATES = f"""
    SELECT study_id, model, make_timestamp(epoch_us(scored_at))::DATE AS day,
           {CONFUSION_COUNTS}, {ACCURACY}, {ERROR_RATES}
    FROM class_scores WHERE phase = 'test' GROUP BY ALL
"""

CURRENT_FOLD_METRICS = f"WITH {CURRENT_ENTRIES} SELECT * FROM metrics"
