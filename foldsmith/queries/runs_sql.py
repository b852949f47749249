"""DuckDB SQL equivalents of the queries on logged runs."""

from foldsmith.evaluation.run_log import METRICS
from foldsmith.queries.datasets_sql import cells, format_columns, number
from foldsmith.tasks import CLASSIFICATION, MODELS, REGRESSION, SELECTORS

CURRENT_ENTRIES = f"""
    newest AS (
        SELECT * REPLACE ({format_columns(number("{}") + " AS {}", METRICS)}) FROM fold_results
        QUALIFY row_number() OVER (
            PARTITION BY run_id, model, selector, fold ORDER BY logged_at DESC, entry_id DESC
        ) = 1
    ),
    succeeded AS (SELECT * FROM newest WHERE error_text IS NULL),
    metrics AS (
        SELECT run_id, model, selector, fold, feature AS metric, value AS metric_value, entry_id, logged_at
        FROM {cells("succeeded", "*", METRICS)} WHERE value IS NOT NULL
    )
"""

METRIC_SUMMARY = f"""
    WITH {CURRENT_ENTRIES}
    SELECT run_id, model, selector, metric, count(*) AS n_folds, avg(metric_value) AS mean,
           stddev_pop(metric_value) AS std
    FROM metrics GROUP BY ALL
"""

FEATURE_REDUCTION = f"""
    WITH {CURRENT_ENTRIES}
    SELECT run_id, model, selector, count(*) AS n_folds, n_features, avg(n_selected) AS mean_selected,
           stddev_pop(n_selected) AS std_selected,
           100 * (n_features - mean_selected) / nullif(n_features, 0) AS reduction_pct
    FROM succeeded JOIN runs USING (run_id) WHERE n_selected IS NOT NULL GROUP BY run_id, model, selector, n_features
"""

FINISHED_EXPERIMENTS = f"""
    WITH {CURRENT_ENTRIES}
    SELECT run_id, model, selector, task, {format_columns("avg({}) AS {}", ("accuracy", "type1_error", "type2_error"))},
           avg(IF(log_target, approx_rmse, rmse)) AS rmse, avg(r2) AS r2
    FROM succeeded JOIN runs USING (run_id) WHERE fold BETWEEN 1 AND 5 GROUP BY ALL HAVING count(*) = 5
"""


def _expand_choice_sql(choice_col: str, names_by_task: dict) -> str:
    return f"""unnest(
        CASE WHEN {choice_col} != 'all' THEN [{choice_col}] WHEN task = '{CLASSIFICATION}' THEN {list(names_by_task[CLASSIFICATION])}
             WHEN task = '{REGRESSION}' THEN {list(names_by_task[REGRESSION])} END
    )"""


FOLDS_TO_TRAIN = f"""
    WITH {CURRENT_ENTRIES},
    models AS (SELECT *, {_expand_choice_sql("model_choice", MODELS)} AS model FROM runs),
    experiments AS (SELECT run_id, model, {_expand_choice_sql("selector_choice", SELECTORS)} AS selector FROM models)
    SELECT run_id, model, selector, fold, IF(entry_id IS NULL, 'not_logged', 'failed') AS reason
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM experiments)
    LEFT JOIN newest USING (run_id, model, selector, fold) WHERE entry_id IS NULL OR error_text IS NOT NULL
"""

# DuckDB has no error function, so the normal tail is integrated by Simpson's rule.
LARGE_SIGNED_RANK = f"""
    WITH {CURRENT_ENTRIES},
    paired AS (
        SELECT a.model AS model_a, b.model AS model_b, round(a.accuracy - b.accuracy, 12) AS d
        FROM succeeded AS a JOIN succeeded AS b USING (run_id, selector, fold)
        WHERE a.model < b.model AND d IS NOT NULL
    ),
    ranked AS (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS r, count(*) OVER up - rank() OVER up + 1 AS t
        FROM paired WINDOW up AS (PARTITION BY model_a, model_b, d = 0 ORDER BY abs(d))
    ),
    sums AS (
        SELECT model_a, model_b, count(*) AS n_pairs, round(avg(d), 12) AS mean_diff,
               nullif(count(*) FILTER (d != 0), 0)::DOUBLE AS m,
               IF(m > 0, least(sum(IF(d > 0, r, 0)), sum(IF(d < 0, r, 0))), NULL) AS statistic,
               (statistic - m * (m + 1) / 4)
                   / sqrt(m * (m + 1) * (2 * m + 1) / 24 - sum(t * t - 1) FILTER (d != 0) / 48) AS z,
               0.01 / (4 + abs(z)) AS step
        FROM ranked GROUP BY model_a, model_b
    ),
    tails AS (
        SELECT *, sqrt(2 / pi()) * step / 3 * list_sum(
            [IF(i = 0, 1, 2 + 2 * (i % 2)) * exp(-pow(abs(z) + i * step, 2) / 2) FOR i IN range(4000)]
        ) AS tail
        FROM sums
    )
    SELECT model_a, model_b, n_pairs, mean_diff, statistic, z, IF(tail < 1e-300, 0, tail) AS p_value,
           IF(p_value < 0.05, IF(mean_diff > 0, model_a, model_b), NULL) AS winner
    FROM tails
"""
