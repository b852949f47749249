"""DuckDB reference SQL for the feature selection queries that can be expressed in SQL."""

from foldsmith.queries.datasets_sql import CLEAN_HOMES

PRICE_CORRELATIONS = f"""
    WITH {CLEAN_HOMES}
    SELECT feature, IF(min(value) < max(value) AND min(price) < max(price), corr(value, price), NULL) AS r,
           coalesce(abs(r) >= 0.1, false) AS selected
    FROM clean_homes GROUP BY feature
"""
