"""Reference SQL (DuckDB) for the one-operator jobs of
:mod:`tillroll.jobs.operators`, over the raw tables as views."""

from tillroll.plans.reference_sql import (ALL_CLEAN_CTES, DAILY_PREFIX, ORDER_CLEAN_CTE, PROMOTED_LINES_CTE)

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT order_id, menu_id, quantity, sales_date FROM order_lines"

DROP_INCOMPLETE_ROWS_SQL = f"""WITH {ORDER_CLEAN_CTE}
SELECT order_id, menu_id, quantity, sales_date FROM order_typed
WHERE order_id IS NOT NULL AND menu_id IS NOT NULL AND quantity IS NOT NULL AND sales_date IS NOT NULL"""

NORMALIZE_HEADERS_SQL = "SELECT * FROM menu_prices"

RENAME_COLUMNS_SQL = "SELECT menu_id, _name AS name, price, cogs, effective_date FROM menu_prices"

_LINES = f"WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE}"

JOIN_EFFECTIVE_PRICES_SQL = f"""{_LINES}
SELECT order_id, menu_id, sales_date, quantity, effective_date, price, cogs FROM priced_lines"""

JOIN_ACTIVE_PROMOTIONS_SQL = f"""{_LINES}
SELECT order_id, menu_id, sales_date, quantity, effective_date, price, cogs, promotion_id, disc_value, max_disc
FROM promoted_lines"""

CAPPED_DISCOUNT_OR_CAP_SQL = f"""{_LINES}
SELECT order_id, menu_id, sales_date, effective_date, promotion_id, line_sales,
       CAST(CASE WHEN promotion_id IS NULL THEN 0
                 WHEN CAST(line_sales AS DECIMAL(24,2)) * disc_value <= max_disc
                 THEN CAST(line_sales AS DECIMAL(24,2)) * disc_value
                 ELSE max_disc END AS DECIMAL(38,6)) AS line_discount
FROM promoted_lines"""

JOIN_WEEK_PROMOTIONS_SQL = f"""{_LINES},
weeks AS (
    SELECT CAST(date_trunc('week', sales_date) AS DATE) AS week_start, menu_id,
           CAST(SUM(line_sales) AS DECIMAL(38,2)) AS weekly_sales
    FROM promoted_lines GROUP BY 1, 2
)
SELECT w.week_start, w.menu_id, w.weekly_sales, p.id AS promotion_id, p.disc_value, p.max_disc
FROM weeks w LEFT JOIN promotion_clean p ON w.week_start BETWEEN p.start_date AND p.end_date"""

DAILY_TOTALS_SQL = f"""{DAILY_PREFIX}
SELECT sales_date, menu_id, daily_quantity, daily_sales, daily_cogs, discount_value, daily_profit FROM daily_sales"""

WEEKLY_TOTALS_SQL = f"""{_LINES}
SELECT CAST(date_trunc('week', sales_date) AS DATE) AS week_start, menu_id,
       CAST(COALESCE(MAX(promotion_id), 0) AS BIGINT) AS promotion_id,
       CAST(SUM(quantity) AS BIGINT) AS weekly_quantity,
       CAST(SUM(line_sales) AS DECIMAL(38,2)) AS weekly_sales,
       CAST(SUM(line_cogs) AS DECIMAL(38,2)) AS weekly_cogs,
       CAST(SUM(line_gross_profit) AS DECIMAL(38,2)) AS weekly_gross_profit
FROM promoted_lines GROUP BY 1, 2"""

DAILY_TOTALS_WITH_PROMOTION_SQL = f"""{_LINES}
SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month, sales_date, menu_id,
       CAST(COALESCE(MAX(promotion_id), 0) AS BIGINT) AS promotion_id,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(line_sales) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(line_cogs) AS DECIMAL(38,2)) AS cogs,
       CAST(SUM(COALESCE(line_discount, 0)) AS DECIMAL(38,6)) AS discount,
       CAST(SUM(line_sales - line_cogs - COALESCE(line_discount, 0)) AS DECIMAL(38,6)) AS profit
FROM promoted_lines GROUP BY sales_date, menu_id"""

NORMALIZE_DATES_SQL = """
SELECT DISTINCT sales_date AS sales_date_text,
       CAST(COALESCE(TRY_STRPTIME(trim(sales_date), '%Y-%m-%d'),
                     TRY_STRPTIME(trim(sales_date), '%Y-%m-%d %H:%M:%S'),
                     TRY_STRPTIME(trim(sales_date), '%m/%d/%Y'),
                     TRY_STRPTIME(trim(sales_date), '%Y/%m/%d')) AS DATE) AS sales_date
FROM order_lines WHERE sales_date IS NOT NULL"""

_DATES = f"WITH {ORDER_CLEAN_CTE}, dates AS (SELECT DISTINCT sales_date FROM order_clean)"

YEAR_AND_MONTH_SQL = f"""{_DATES}
SELECT sales_date, CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month
FROM dates"""

WEEK_START_SQL = f"""{_DATES}
SELECT sales_date, CAST(date_trunc('week', sales_date) AS DATE) AS week_start FROM dates"""

SUNDAY_WEEK_NUMBER_SQL = f"""{_DATES}
SELECT week_start, CAST(strftime(week_start, '%U') AS INTEGER) AS week
FROM (SELECT DISTINCT CAST(date_trunc('week', sales_date) AS DATE) AS week_start FROM dates)"""
