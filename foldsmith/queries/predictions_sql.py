"""DuckDB SQL equivalents of the queries on stored predictions."""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""
ERROR_RATES = """
    coalesce(avg(prediction) FILTER (label = 0), 0) AS type1_error,
    coalesce(avg(1 - prediction) FILTER (label = 1), 0) AS type2_error
"""
ACCURACY = "count(*) FILTER (label = prediction) / count(*) AS accuracy"

_RATES = f"""
    count(*) AS n, {ACCURACY}, coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
    coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
    coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1, {ERROR_RATES}
"""
_HELD_OUT = "(SELECT * FROM class_scores WHERE phase = 'test')"
_SCORED = "(SELECT * FROM class_scores WHERE phase = 'test' AND score IS NOT NULL)"
_PREDICTED = "(SELECT *, actual - predicted AS miss FROM price_scores WHERE NOT isnan(predicted))"
_R2 = """
    CASE WHEN count(*) = 1 THEN NULL WHEN min(actual) = max(actual) THEN bool_and(miss = 0)::INT
         ELSE 1 - avg(miss * miss) / var_pop(actual) END AS r2
"""
_FOLD_ACCURACY = f"fold_accuracy AS (SELECT study_id, model, fold, {ACCURACY} FROM {_HELD_OUT} GROUP BY ALL)"
_POINTS = f"""
    steps AS (
        SELECT study_id, model, fold, row_number() OVER down AS point_no, score AS threshold,
               (sum(sum(label)) OVER down)::BIGINT AS tp, (sum(sum(1 - label)) OVER down)::BIGINT AS fp,
               (sum(sum(label)) OVER whole)::BIGINT AS p, (sum(sum(1 - label)) OVER whole)::BIGINT AS n
        FROM {_SCORED} GROUP BY study_id, model, fold, score
        WINDOW whole AS (PARTITION BY study_id, model, fold),
               down AS (PARTITION BY study_id, model, fold ORDER BY score DESC)
        QUALIFY p > 0 AND n > 0
    ),
    points AS (
        SELECT *, fp / n AS fpr, tp / p AS tpr, IF(point_no = 0, 1, tp / (tp + fp)) AS precision
        FROM (FROM steps UNION ALL SELECT study_id, model, fold, 0, NULL, 0, 0, p, n FROM steps WHERE point_no = 1)
    )
"""


def _interpolated_curve_sql(count_col: str, total_col: str, y_col: str) -> str:
    """Build CTEs that linearly interpolate each fold's curve at 100 grid points.

    Each value is interpolated between the last curve point at or before the grid point and the next curve point.
    """
    return f"""
        {_POINTS},
        segments AS (
            SELECT *, 99 * {count_col} AS scaled, lead({count_col}) OVER along AS next_x, lead({y_col}) OVER along AS next_y
            FROM points WINDOW along AS (PARTITION BY study_id, model, fold ORDER BY point_no)
            QUALIFY next_x IS DISTINCT FROM {count_col}
        ),
        grid AS (
            SELECT study_id, model, fold, grid_no, grid_no * {total_col} AS scaled
            FROM (SELECT *, unnest(range(100)) AS grid_no FROM points WHERE point_no = 0)
        ),
        heights AS (
            SELECT study_id, model, grid_no, p, n,
                   {y_col} + coalesce((next_y - {y_col}) * (grid.scaled / 99 - {count_col}) / (next_x - {count_col}), 0) AS y
            FROM grid ASOF JOIN segments USING (study_id, model, fold, scaled)
        )
    """


PRICE_PAIRS = f"""
    SELECT *, min(least(actual_price, predicted_price)) OVER own AS range_low,
           max(greatest(actual_price, predicted_price)) OVER own AS range_high
    FROM (
        SELECT score_id, study_id, model, IF(is_log, exp(actual), actual) AS actual_price,
               IF(is_log, exp(predicted), predicted) AS predicted_price
        FROM {_PREDICTED}
    ) WINDOW own AS (PARTITION BY study_id, model)
"""

DOLLAR_ERRORS = f"""
    SELECT study_id, model, fold, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, {_R2}
    FROM {_PREDICTED} WHERE NOT is_log GROUP BY study_id, model, fold
"""

LOG_ERRORS = f"""
    SELECT study_id, model, fold, count(*) AS n, sqrt(avg(miss * miss)) AS log_rmse, avg(abs(miss)) AS log_mae, {_R2},
           avg(exp(actual)) * sqrt(exp(log_rmse * log_rmse) - 1) AS approx_rmse,
           avg(exp(actual)) * sinh(log_rmse) AS approx_rmse_sinh
    FROM {_PREDICTED} WHERE is_log GROUP BY study_id, model, fold
"""

CONFUSION_CELLS = f"""
    SELECT study_id, model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
           unnest([tn, fp, fn, tp]) AS n,
           unnest([tn, fp, fn, tp]) / nullif(unnest([tn + fp, tn + fp, fn + tp, fn + tp]), 0) AS share
    FROM (SELECT study_id, model, {CONFUSION_COUNTS} FROM {_HELD_OUT} GROUP BY ALL)
"""

POOLED_RATES = (
    f"SELECT study_id, model, {_RATES} FROM {_HELD_OUT} GROUP BY study_id, model"
)

FOLD_RATES = f"""
    WITH ranked AS (
        SELECT *, IF(score IS NULL, 0, label) AS pos, IF(score IS NULL, 0, 1 - label) AS neg,
               (rank() OVER up + count(*) OVER up) / 2 AS mean_rank
        FROM class_scores WINDOW up AS (PARTITION BY study_id, model, fold, phase ORDER BY score NULLS LAST)
    )
    SELECT study_id, model, fold, phase, {_RATES},
           (sum(pos * mean_rank) - sum(pos) * (sum(pos) + 1) / 2) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
    FROM ranked GROUP BY study_id, model, fold, phase
"""

OVERFITTING = f"""
    SELECT study_id, model, avg(accuracy) FILTER (phase = 'train') AS train_accuracy,
           avg(accuracy) FILTER (phase = 'test') AS test_accuracy,
           round(train_accuracy - test_accuracy, 12) AS gap, gap > 0.05 AS overfit
    FROM (SELECT study_id, model, fold, phase, {ACCURACY} FROM class_scores GROUP BY ALL)
    GROUP BY study_id, model HAVING gap IS NOT NULL
"""

ROC_POINTS = f"WITH {_POINTS} SELECT study_id, model, fold, point_no, threshold, fpr, tpr FROM points"

PRECISION_RECALL_POINTS = f"""
    WITH {_POINTS} SELECT study_id, model, fold, point_no, threshold, tpr AS recall, precision FROM points
"""

CURVE_AREAS = f"""
    WITH {_POINTS},
    strips AS (
        SELECT study_id, model, fold, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS trapezoid,
               (tpr - lag(tpr) OVER along) * precision AS step
        FROM points WINDOW along AS (PARTITION BY study_id, model, fold ORDER BY point_no)
    )
    SELECT study_id, model, count(*) AS n_folds, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc,
           avg(ap) AS mean_ap, stddev_pop(ap) AS std_ap
    FROM (SELECT study_id, model, fold, sum(trapezoid) AS auc, sum(step) AS ap FROM strips GROUP BY ALL) GROUP BY ALL
"""

MEAN_ROC = f"""
    WITH {_interpolated_curve_sql("fp", "n", "tpr")}
    SELECT study_id, model, grid_no, grid_no / 99 AS fpr, round(avg(IF(grid_no = 0, 0, y)), 12) AS mean_tpr,
           round(stddev_pop(IF(grid_no = 0, 0, y)), 12) AS std_tpr
    FROM heights GROUP BY ALL
"""

MEAN_PRECISION_RECALL = f"""
    WITH {_interpolated_curve_sql("tp", "p", "precision")}
    SELECT study_id, model, grid_no, grid_no / 99 AS recall, round(avg(y), 12) AS mean_precision,
           round(stddev_pop(y), 12) AS std_precision, sum(p) / sum(p + n) AS baseline
    FROM heights GROUP BY ALL
"""

CALIBRATION = f"""
    SELECT study_id, model, len([e FOR e IN range(1, 10) IF e / 10 < score]) AS bin, count(*) AS n,
           avg(score) AS mean_score, avg(label) AS positive_rate
    FROM {_SCORED} GROUP BY ALL
"""

SCORE_LOSSES = f"""
    SELECT study_id, model, count(*) AS n, avg(pow(score - label, 2)) AS brier,
           avg(-ln(IF(label = 1, p, 1 - p))) AS log_loss
    FROM (SELECT *, least(greatest(score, pow(2, -52)), 1 - pow(2, -52)) AS p FROM {_SCORED}) GROUP BY ALL
"""

ERROR_BREAKDOWN = f"""
    SELECT study_id, model, count(*) AS n, count(*) FILTER (prediction > label) AS false_positives,
           count(*) FILTER (prediction < label) AS false_negatives, avg(wrong::INT) AS error_rate,
           avg(score) FILTER (NOT wrong) AS mean_correct, stddev_pop(score) FILTER (NOT wrong) AS std_correct,
           avg(score) FILTER (wrong) AS mean_wrong, stddev_pop(score) FILTER (wrong) AS std_wrong,
           count(*) FILTER (wrong AND score NOT BETWEEN 0.3 AND 0.7) AS confident_errors,
           confident_errors > 0.3 * count(*) FILTER (wrong) AS overconfident
    FROM (SELECT *, label != prediction AS wrong FROM {_SCORED}) GROUP BY study_id, model
"""

SCORE_HISTOGRAMS = f"""
    WITH members AS (
        SELECT study_id, model, score, IF(label = prediction, 'correct', 'incorrect') AS series, 30 AS bins
        FROM {_SCORED}
        UNION ALL
        SELECT study_id, model, score, IF(prediction = 1, 'false_positive', 'false_negative'), 20
        FROM {_SCORED} WHERE label != prediction
    ),
    ranges AS (
        SELECT study_id, model, series, bins, list(score) AS xs,
               min(score) - IF(min(score) = max(score), 0.5, 0) AS lo,
               max(score) + IF(min(score) = max(score), 0.5, 0) AS hi
        FROM members GROUP BY ALL
    )
    SELECT study_id, model, series, bin, lo + bin * (hi - lo) / bins AS bin_low,
           lo + (bin + 1) * (hi - lo) / bins AS bin_high,
           len([x FOR x IN xs IF least(floor(bins * (x - lo) / (hi - lo)), bins - 1) = bin]) AS n
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
"""

RESCALED_MARGINS = f"""
    SELECT score_id, study_id, model, fold,
           (m - min(m) OVER own) / nullif(max(m) OVER own - min(m) OVER own, 0) AS scaled_score
    FROM (SELECT *, IF(isnan(margin), NULL, margin) AS m FROM {_HELD_OUT})
    WINDOW own AS (PARTITION BY study_id, model, fold) QUALIFY count(score) OVER own = 0 AND m IS NOT NULL
"""

EXACT_SIGNED_RANK = f"""
    WITH {_FOLD_ACCURACY},
    paired AS (
        SELECT study_id, a.model AS model_a, b.model AS model_b, a.accuracy - b.accuracy AS raw, round(raw, 12) AS d
        FROM fold_accuracy AS a JOIN fold_accuracy AS b USING (study_id, fold) WHERE a.model < b.model
    ),
    ranked AS (
        SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS r
        FROM paired WINDOW up AS (PARTITION BY study_id, model_a, model_b, d = 0 ORDER BY abs(d))
    ),
    tests AS (
        SELECT study_id, model_a, model_b, count(*) AS n_folds, round(avg(raw), 12) AS mean_diff,
               least(sum(IF(d > 0, r, 0)), sum(IF(d < 0, r, 0))) AS statistic,
               coalesce(list(r) FILTER (d != 0), []) AS ranks, sum(IF(d != 0, r, 0)) AS total
        FROM ranked GROUP BY ALL
    ),
    signings AS (
        SELECT *, coalesce(list_sum([ranks[i + 1] FOR i IN range(len(ranks)) IF (signs >> i) & 1 = 1]), 0) AS plus
        FROM (SELECT *, unnest(range(1::BIGINT << len(ranks))) AS signs FROM tests)
    )
    SELECT study_id, model_a, model_b, n_folds, mean_diff, statistic,
           avg((least(plus, total - plus) <= statistic)::INT) AS p_value,
           IF(p_value < 0.05, IF(mean_diff > 0, model_a, model_b), NULL) AS winner
    FROM signings GROUP BY study_id, model_a, model_b, n_folds, mean_diff, statistic
"""

# The p-value is the chi-square tail with 2 degrees of freedom, since a study has at most three models.
FRIEDMAN = f"""
    WITH {_FOLD_ACCURACY},
    ranked AS (
        SELECT *, count(DISTINCT model) OVER (PARTITION BY study_id) AS k, (rank() OVER up + count(*) OVER up) / 2 AS r,
               count(*) OVER (PARTITION BY study_id, fold, accuracy) AS t
        FROM fold_accuracy WINDOW up AS (PARTITION BY study_id, fold ORDER BY accuracy)
        QUALIFY k >= 3 AND count(*) OVER (PARTITION BY study_id, fold) = k
    ),
    sums AS (SELECT study_id, k, model, count(*) AS n, sum(r) AS r, sum(t * t - 1) AS ties FROM ranked GROUP BY ALL)
    SELECT study_id, k AS n_models, n AS n_folds,
           round((12 * sum(r * r) / (n * k * (k + 1)) - 3 * n * (k + 1))
                 / nullif(1 - sum(ties) / (n * k * (k * k - 1)), 0), 9) AS statistic,
           exp(-statistic / 2) AS p_value, coalesce(p_value < 0.05, false) AS significant
    FROM sums GROUP BY study_id, k, n
"""
