"""Reference SQL (DuckDB) for the price-elasticity fit, over the raw tables
as views: the price in force picked by a window, the fit by ``regr_slope``.

The weekly price is an exact decimal quotient rounded to six places, as
Spark's decimal division gives it; comparing doubles instead would count
``43.65`` and ``43.650000000000006`` as two prices.
"""

from tillroll.plans.reference_sql import MENU_CLEAN_CTE, ORDER_CLEAN_CTE

PRICE_ELASTICITY_SQL = f"""WITH {ORDER_CLEAN_CTE}, {MENU_CLEAN_CTE},
lines AS (
    SELECT o.order_id, o.menu_id, o.sales_date, o.quantity, m.price, m.effective_date
    FROM order_clean o JOIN menu_clean m ON o.menu_id = m.menu_id AND m.effective_date <= o.sales_date
    WHERE o.quantity > 0
),
picked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, menu_id, sales_date
                                 ORDER BY effective_date DESC, price DESC) AS pick
    FROM lines
),
weeks AS (
    SELECT menu_id, date_trunc('week', sales_date) AS week_start, SUM(quantity) AS units,
           ROUND(CAST(SUM(quantity * price) AS DOUBLE) / SUM(quantity), 6) AS price
    FROM picked WHERE pick = 1 GROUP BY 1, 2
)
SELECT menu_id, CAST(COUNT(*) AS BIGINT) AS weeks,
       regr_slope(ln(units), ln(price)) AS elasticity,
       regr_intercept(ln(units), ln(price)) AS intercept
FROM weeks GROUP BY menu_id
HAVING COUNT(*) >= 8 AND COUNT(DISTINCT price) >= 2"""
