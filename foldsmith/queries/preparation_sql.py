"""DuckDB SQL equivalents of the preparation queries."""

from foldsmith.queries.datasets import FIRMS, HOMES
from foldsmith.queries.datasets_sql import (
    CLEAN_HOMES,
    FIRM_STATISTICS,
    HOME_NUMERIC_COLUMNS,
    HOME_FILL_RULES,
    HOME_STRING_COLUMNS,
    cells,
    pivot_aggregates,
)

_LISTINGS = "(SELECT DISTINCT * FROM home_listings)"
_FILING_CELLS = cells(
    "(SELECT DISTINCT * FROM firm_filings)", "filing_id", FIRMS.features
)

CLEANED_HOMES = f"""
    WITH {CLEAN_HOMES}
    SELECT row_id, ln(price) AS log_price, {pivot_aggregates(HOME_NUMERIC_COLUMNS)},
           {pivot_aggregates([name for name in HOME_STRING_COLUMNS if name in HOMES.modelled], "INT")}
    FROM clean_homes GROUP BY row_id, price
"""

PREPARED_HOMES = f"""
    WITH {CLEAN_HOMES},
    marked AS (
        SELECT *, min(value) OVER f < max(value) OVER f
                  AND abs(value - avg(value) OVER f) > 3 * stddev_pop(value) OVER f AS outlier
        FROM clean_homes WINDOW f AS (PARTITION BY feature)
    ),
    scaled AS (
        SELECT row_id, price, feature,
               IF(min(value) OVER f = max(value) OVER f, 0, (value - avg(value) OVER f) / stddev_pop(value) OVER f)
                   AS value
        FROM clean_homes WHERE row_id NOT IN (SELECT row_id FROM marked WHERE outlier)
        WINDOW f AS (PARTITION BY feature)
    )
    SELECT row_id, price, {pivot_aggregates(HOMES.modelled)} FROM scaled GROUP BY row_id, price
"""

LISTING_NULLS = f"""
    WITH counts AS (
        SELECT feature, pos, count(*) - count(value) AS n_missing
        FROM {cells("home_listings", "listing_id", HOME_NUMERIC_COLUMNS)} GROUP BY ALL
        UNION ALL
        SELECT feature, pos + {len(HOME_NUMERIC_COLUMNS)}, count(*) - count(value)
        FROM {cells("home_listings", "listing_id", HOME_STRING_COLUMNS, numeric=False)} GROUP BY ALL
    )
    SELECT feature, n_missing, n_missing = 0 AS passed,
           n_missing > 0 AND row_number() OVER (ORDER BY n_missing = 0, pos) <= 5 AS named
    FROM counts
"""

INVALID_FILINGS = f"""
    SELECT filing_id, count(*) FILTER (value IS NULL) AS n_missing, count(*) FILTER (isinf(value)) AS n_infinite,
           IF(n_missing > 0, 'missing', 'infinite') AS reason,
           first(feature ORDER BY value IS NOT NULL, pos) AS first_feature
    FROM {_FILING_CELLS} WHERE value IS NULL OR isinf(value) GROUP BY filing_id
"""

FILL_RULES = f"WITH {HOME_FILL_RULES} SELECT * FROM number_rules UNION ALL BY NAME SELECT * FROM string_rules"

IMPUTED_LISTINGS = f"""
    WITH {HOME_FILL_RULES},
    numbers AS (
        SELECT listing_id, feature, IF(dropped, NULL, coalesce(value, median_fill)) AS value
        FROM {cells(_LISTINGS, "listing_id", HOME_NUMERIC_COLUMNS)} JOIN number_rules USING (feature)
    ),
    strings AS (
        SELECT listing_id, feature, IF(dropped, NULL, coalesce(value, mode_fill)) AS value
        FROM {cells(_LISTINGS, "listing_id", HOME_STRING_COLUMNS, numeric=False)} JOIN string_rules USING (feature)
    )
    SELECT * FROM (SELECT listing_id, {pivot_aggregates(HOME_NUMERIC_COLUMNS)} FROM numbers GROUP BY listing_id)
    JOIN (SELECT listing_id, {pivot_aggregates(HOME_STRING_COLUMNS, "VARCHAR")} FROM strings GROUP BY listing_id) USING (listing_id)
"""

CATEGORY_CODES = f"""
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY min(row_id)) - 1 AS code,
           value AS category, min(row_id) AS first_row_id
    FROM {cells("homes", "row_id", HOME_STRING_COLUMNS, numeric=False)} GROUP BY feature, value
"""

ENCODED_LISTINGS = f"""
    WITH coded AS (
        SELECT listing_id, new.feature, coalesce(code, -1) AS value
        FROM {cells(_LISTINGS, "listing_id", HOME_STRING_COLUMNS, numeric=False)} AS new
        LEFT JOIN ({CATEGORY_CODES}) AS known ON new.feature = known.feature AND value IS NOT DISTINCT FROM category
    )
    SELECT listing_id, {pivot_aggregates(HOME_STRING_COLUMNS, "INT")} FROM coded GROUP BY listing_id
"""

SCALED_FILINGS = f"""
    WITH {FIRM_STATISTICS},
    scaled AS (
        SELECT filing_id, feature, coalesce(isinf(value), false) AS infinite,
               (value - mean) / IF(lo = hi, 1, deviation) AS value
        FROM {_FILING_CELLS} JOIN firm_stats USING (feature)
    )
    SELECT filing_id, {pivot_aggregates(FIRMS.features)} FROM scaled GROUP BY filing_id HAVING NOT bool_or(infinite)
"""

OUTLIER_FLAGS = (
    f"WITH {FIRM_STATISTICS} SELECT row_id, z_outlier, iqr_outlier FROM firm_flags"
)

FIRMS_WITHOUT_OUTLIERS = f"""
    WITH {FIRM_STATISTICS} SELECT * FROM firms WHERE row_id IN (SELECT row_id FROM firm_flags WHERE NOT z_outlier)
"""

CLASS_WEIGHTS = """
    SELECT row_id, bankrupt,
           count(*) OVER () / count(DISTINCT bankrupt) OVER () / count(*) OVER (PARTITION BY bankrupt) AS weight
    FROM firms
"""
