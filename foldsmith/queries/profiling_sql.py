"""DuckDB SQL equivalents of the profiling queries."""

from foldsmith.queries.datasets import FIRMS
from foldsmith.queries.datasets_sql import (
    FIRM_STATISTICS,
    HOME_NUMERIC_COLUMNS,
    HOME_FILL_RULES,
    HOME_STRING_COLUMNS,
    number,
)

_SAFE_CORR = "IF(min({0}) < max({0}) AND min({1}) < max({1}), corr({0}, {1}), NULL)"
_PAIRS = f"""
    {FIRM_STATISTICS},
    present AS (SELECT * FROM firm_cells WHERE value IS NOT NULL),
    pairs AS (
        SELECT a.feature AS feature1, b.feature AS feature2, a.pos < b.pos AS in_order, count(*) AS n,
               {_SAFE_CORR.format("a.value", "b.value")} AS r
        FROM present AS a JOIN present AS b USING (row_id) GROUP BY ALL
    )
"""

FIRM_OVERVIEW = f"""
    WITH {FIRM_STATISTICS},
    target AS (SELECT var_samp(bankrupt) AS variance, quantile_cont(bankrupt, [0.25, 0.75]) AS q FROM firms),
    variances AS (SELECT variance FROM firm_stats UNION ALL SELECT variance FROM target),
    distinct_rows AS (SELECT DISTINCT industry, bankrupt, {", ".join(map(number, FIRMS.features))} FROM firms)
    SELECT count(*) AS n_rows, {len(FIRMS.features) + 1} AS n_numeric, 1 AS n_string,
           count(*) FILTER (bankrupt = 0) AS n_class_0, count(*) FILTER (bankrupt = 1) AS n_class_1,
           n_class_1 / nullif(n_class_0, 0) AS positive_ratio,
           count(*) - count(industry) + (SELECT count(*) - count(value) FROM firm_cells) AS n_missing,
           count(*) - (SELECT count(*) FROM distinct_rows) AS n_duplicates,
           (SELECT count(*) FROM variances WHERE variance = 0) AS n_zero_variance,
           (SELECT count(*) FROM variances WHERE variance < 0.01) AS n_low_variance,
           (SELECT count(DISTINCT feature) FROM firm_marked WHERE iqr_out) + (
               SELECT least(count(*), 1) FROM firms, target
               WHERE bankrupt NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
           ) AS n_with_outliers
    FROM firms
"""

HOME_COLUMNS = f"""
    WITH {HOME_FILL_RULES},
    counted AS (
        SELECT 'price' AS column_name, 'numeric' AS kind, 0 AS n_missing, NULL::BIGINT AS n_distinct
        UNION ALL SELECT feature, 'numeric', count(*) - count(value), NULL FROM home_numbers GROUP BY feature
        UNION ALL SELECT feature, 'string', count(*) - count(value), count(DISTINCT value)
                  FROM home_strings GROUP BY feature
    )
    SELECT column_name, kind, n_missing, 100 * n_missing / (SELECT count(*) FROM homes) AS pct_missing,
           IF(n_missing > 0, row_number() OVER (ORDER BY n_missing DESC, column_name), NULL) AS missing_place,
           n_distinct, n_distinct > 20 AS high_cardinality
    FROM counted
"""

HOME_OVERVIEW = f"""
    WITH {HOME_FILL_RULES},
    profiled AS ({HOME_COLUMNS}),
    variances AS (
        SELECT var_samp(value) AS variance FROM home_numbers GROUP BY feature
        UNION ALL SELECT var_samp(price) FROM homes
    ),
    distinct_rows AS (SELECT DISTINCT price, {", ".join([*map(number, HOME_NUMERIC_COLUMNS), *HOME_STRING_COLUMNS])} FROM homes)
    SELECT count(*) AS n_rows, avg(price) AS price_mean, median(price) AS price_median,
           stddev_samp(price) AS price_std, min(price)::DOUBLE AS price_min, max(price)::DOUBLE AS price_max,
           IF(price_std = 0 AND n_rows > 2, 0, skewness(price)) AS price_skewness,
           IF(price_std = 0 AND n_rows > 3, 0, kurtosis(price)) AS price_kurtosis,
           count(*) - (SELECT count(*) FROM distinct_rows) AS n_duplicates,
           {len(HOME_NUMERIC_COLUMNS) + 1} AS n_numeric, {len(HOME_STRING_COLUMNS)} AS n_string,
           (SELECT count(*) FROM profiled WHERE n_missing > 0) AS n_with_missing,
           (SELECT count(*) FROM variances WHERE variance = 0) AS n_zero_variance,
           (SELECT count(*) FROM variances WHERE variance < 1) AS n_low_variance,
           (SELECT count(*) FROM profiled WHERE high_cardinality) AS n_high_cardinality
    FROM homes
"""

CLASS_BALANCE = """
    SELECT bankrupt, n_rows, n_rows / sum(n_rows) OVER () AS share,
           n_rows / nullif(sum(n_rows) OVER () - n_rows, 0) AS ratio_to_other,
           sum(n_rows * (1 - bankrupt)) OVER () > 10 * sum(n_rows * bankrupt) OVER () AS severe,
           sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
    FROM (SELECT bankrupt, count(*) AS n_rows FROM firms GROUP BY bankrupt)
"""

DUPLICATE_HOMES = f"""
    SELECT row_id, min(row_id) OVER same AS first_row_id, count(*) OVER same AS group_size
    FROM homes WINDOW same AS (PARTITION BY price, {", ".join([*map(number, HOME_NUMERIC_COLUMNS), *HOME_STRING_COLUMNS])})
    QUALIFY row_id > first_row_id
"""

FEATURE_STATISTICS = f"""
    WITH {FIRM_STATISTICS},
    skewed AS (
        SELECT feature, n, mean, sqrt(variance) AS std, lo AS min_value, q[1] AS q1, q[2] AS median, q[3] AS q3,
               hi AS max_value,
               CASE WHEN n < 3 THEN NULL WHEN lo = hi THEN 0
                    ELSE avg(pow((value - mean) / deviation, 3)) * sqrt(n * (n - 1)) / (n - 2) END AS skewness
        FROM firm_marked GROUP BY feature, n, mean, variance, lo, hi, q
    )
    SELECT *, coalesce(abs(skewness) > 2, false) AS severe_skew,
           row_number() OVER (ORDER BY round(skewness, 9) DESC NULLS LAST, feature) AS skew_place
    FROM skewed
"""

VARIABILITY = f"""
    WITH {FIRM_STATISTICS}
    SELECT feature, count(DISTINCT value) AS n_distinct, n_distinct / count(*) AS distinct_ratio, variance,
           CASE WHEN distinct_ratio < 0.01 THEN 'constant' WHEN variance < 0.01 THEN 'low_variance' ELSE 'ok' END
               AS verdict
    FROM firm_marked GROUP BY feature, variance
"""

FEATURE_HISTOGRAMS = f"""
    WITH {FIRM_STATISTICS},
    ranges AS (
        SELECT feature, IF(lo = hi, lo - 0.5, lo) AS low, IF(lo = hi, hi + 0.5, hi) AS high FROM firm_stats WHERE n > 0
    ),
    counts AS (
        SELECT feature, least(floor(50 * (value - low) / (high - low)), 49) AS bin, count(*) AS n
        FROM firm_cells JOIN ranges USING (feature) WHERE value IS NOT NULL GROUP BY ALL
    )
    SELECT feature, bin::INT AS bin, low + bin * (high - low) / 50 AS bin_low,
           low + (bin + 1) * (high - low) / 50 AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
"""

PRICE_DENSITY = """
    WITH prices AS (SELECT unnest(['price', 'log']) AS scale, unnest([price::DOUBLE, ln(price)]) AS v FROM homes),
    ranges AS (
        SELECT scale, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
        FROM prices GROUP BY scale HAVING lo < hi
    ),
    grid AS (
        SELECT scale, grid_no, lo + grid_no * (hi - lo) / 199 AS x, bandwidth
        FROM (SELECT *, unnest(range(200)) AS grid_no FROM ranges)
    ),
    heights AS (
        SELECT scale, grid_no, x, bandwidth, avg(exp(-pow((x - v) / bandwidth, 2) / 2)) AS height
        FROM grid JOIN prices USING (scale) GROUP BY ALL
    )
    SELECT * EXCLUDE (height, raw), IF(raw < 1e-30, 0, raw) AS density
    FROM (SELECT *, height / bandwidth / sqrt(2 * pi()) AS raw FROM heights)
"""

FEATURE_BOXES = f"""
    WITH {FIRM_STATISTICS}
    SELECT feature, mean, q[1] AS q1, q[2] AS median, q[3] AS q3,
           least(q[1], min(value) FILTER (value >= q[1] - 1.5 * (q[3] - q[1]))) AS whisker_low,
           greatest(q[3], max(value) FILTER (value <= q[3] + 1.5 * (q[3] - q[1]))) AS whisker_high,
           count(*) FILTER (iqr_out) AS n_outliers, 100 * n_outliers / count(*) AS pct_outliers,
           row_number() OVER (ORDER BY n_outliers DESC, pos) AS place
    FROM firm_marked WHERE n > 0 GROUP BY feature, pos, mean, q
"""

Z_OUTLIER_COUNTS = f"""
    WITH {FIRM_STATISTICS}
    SELECT feature, count(*) FILTER (z_out) AS n_outliers, 100 * n_outliers / count(*) AS pct_outliers,
           row_number() OVER (ORDER BY n_outliers DESC, feature) AS place,
           (SELECT avg(z_outlier::INT) > 0.05 FROM firm_flags) AS too_many
    FROM firm_marked GROUP BY feature
"""

OUTLIER_AGREEMENT = f"""
    WITH {FIRM_STATISTICS}
    SELECT z_outlier, iqr_outlier, count(row_id) AS n_rows, count(*) FILTER (bankrupt = 1) AS n_bankrupt,
           avg(bankrupt) AS bankrupt_rate,
           (SELECT coalesce(avg(bankrupt) FILTER (z_outlier) > 1.5 * avg(bankrupt) FILTER (NOT z_outlier), false)
            FROM firm_flags) AS informative
    FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS combinations(z_outlier, iqr_outlier)
    LEFT JOIN firm_flags USING (z_outlier, iqr_outlier) GROUP BY z_outlier, iqr_outlier
"""

TOP_TARGET_CORRELATIONS = f"""
    WITH {FIRM_STATISTICS}, {HOME_FILL_RULES},
    pairs AS (
        SELECT 'firms' AS source, feature, value, bankrupt AS target FROM firm_cells
        UNION ALL SELECT 'homes', feature, value, price FROM home_numbers
    ),
    scored AS (
        SELECT source, feature, {_SAFE_CORR.format("value", "target")} AS r
        FROM pairs WHERE value IS NOT NULL GROUP BY ALL
    )
    SELECT source, row_number() OVER (PARTITION BY source ORDER BY round(r, 9) DESC, feature) AS place, feature, r
    FROM scored WHERE r IS NOT NULL QUALIFY place <= 10
"""

CORRELATION_MATRIX = f"""
    WITH {_PAIRS}
    SELECT feature1, feature2, coalesce(n, 0) AS n, r
    FROM (SELECT feature AS feature1, unnest({FIRMS.features}) AS feature2 FROM firm_stats)
    LEFT JOIN pairs USING (feature1, feature2)
"""

REDUNDANT_PAIRS = f"""
    WITH {_PAIRS}
    SELECT feature1, feature2, r, row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature1, feature2) AS place
    FROM pairs WHERE in_order AND abs(r) > 0.8
"""

CORRELATION_HISTOGRAM = f"""
    WITH {_PAIRS},
    sizes AS (SELECT abs(r) AS x FROM pairs WHERE in_order AND r IS NOT NULL),
    overall AS (
        SELECT min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi, list(x) AS xs,
               100 * avg((x > 0.8)::INT) AS pct_high, 100 * avg((x > 0.5)::INT) AS pct_moderate
        FROM sizes HAVING count(*) > 0
    )
    SELECT bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
           len([x FOR x IN xs IF least(floor(50 * (x - lo) / (hi - lo)), 49) = bin]) AS n_pairs, pct_high, pct_moderate
    FROM (SELECT *, unnest(range(50)) AS bin FROM overall)
"""
