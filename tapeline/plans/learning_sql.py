"""DuckDB reference query for price impact, the only model in `learning` with a closed-form solution."""

from tapeline.plans import common_sql as common
from tapeline.plans import market_sql

PRICE_IMPACT_FIT = f"""
SELECT symbol, count(*) AS minute_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT symbol, imbalance AS x, 10000 * log_return AS y
    FROM {common.RETURNS} JOIN ({market_sql.ORDER_FLOW_IMBALANCE}) USING (symbol, minute)
)
GROUP BY symbol
HAVING count(*) >= 10
"""
