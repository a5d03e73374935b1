"""Reference SQL (DuckDB) for the join audits, over the raw tables as views."""

from tillroll.plans.reference_sql import (ALL_CLEAN_CTES, DAILY_SALES_CTE, MENU_CLEAN_CTE, ORDER_CLEAN_CTE,
                                          PROMOTED_LINES_CTE, PROMOTION_CLEAN_CTE)

MENU_PRICE_GAPS_SQL = f"""WITH {ALL_CLEAN_CTES},
firsts AS (SELECT menu_id, MIN(effective_date) AS first_date FROM menu_clean GROUP BY menu_id),
gaps AS (
    SELECT o.*, CASE WHEN f.first_date IS NULL THEN 'unknown_item' ELSE 'before_first_price' END AS reason
    FROM order_clean o LEFT JOIN firsts f ON o.menu_id = f.menu_id
    WHERE f.first_date IS NULL OR o.sales_date < f.first_date
)
SELECT menu_id, CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month, reason,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       MIN(sales_date) AS first_date, MAX(sales_date) AS last_date
FROM gaps GROUP BY 1, 2, 3, 4"""

PROMOTION_STACKING_IMPACT_SQL = f"""WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE},
once AS (
    SELECT sales_date, CAST(COUNT(*) AS BIGINT) AS priced_lines, CAST(SUM(quantity) AS BIGINT) AS quantity_once,
           CAST(SUM(line_sales) AS DECIMAL(38,2)) AS sales_once
    FROM priced_lines GROUP BY sales_date
),
counted AS (
    SELECT sales_date, CAST(SUM(quantity) AS BIGINT) AS quantity_counted,
           CAST(SUM(line_sales) AS DECIMAL(38,2)) AS sales_counted
    FROM promoted_lines GROUP BY sales_date
),
active AS (
    SELECT o.sales_date, COUNT(p.id) AS active_promotions
    FROM once o LEFT JOIN promotion_clean p ON o.sales_date BETWEEN p.start_date AND p.end_date
    GROUP BY o.sales_date
)
SELECT o.sales_date, CAST(a.active_promotions AS BIGINT) AS active_promotions, o.priced_lines, o.quantity_once,
       c.quantity_counted, o.sales_once, c.sales_counted,
       CAST(GREATEST(a.active_promotions, 1) - 1 AS DOUBLE) AS inflation
FROM once o JOIN counted c USING (sales_date) JOIN active a USING (sales_date)"""


PROMOTION_BUDGET_REPLAY_SQL = f"""WITH {ALL_CLEAN_CTES},
versions AS (
    SELECT menu_id, effective_date, MAX(price) AS price,
           LEAD(effective_date) OVER (PARTITION BY menu_id ORDER BY effective_date) AS valid_until
    FROM menu_clean GROUP BY menu_id, effective_date
),
lines AS (
    SELECT o.sales_date, o.quantity * v.price AS value
    FROM order_clean o JOIN versions v ON o.menu_id = v.menu_id AND o.sales_date >= v.effective_date
        AND (v.valid_until IS NULL OR o.sales_date < v.valid_until)
),
numbered AS (SELECT row_number() OVER () AS n, * FROM promotion_clean WHERE start_date <= end_date),
budget AS (
    SELECT n, SUM(value) AS sales, SUM(LEAST(value * disc_value, max_disc)) AS discount
    FROM numbered JOIN lines ON sales_date BETWEEN start_date - 364 AND end_date - 364 GROUP BY n
),
actual AS (
    SELECT n, SUM(value) AS sales, SUM(LEAST(value * disc_value, max_disc)) AS discount
    FROM numbered JOIN lines ON sales_date BETWEEN start_date AND end_date GROUP BY n
)
SELECT id, start_date, end_date, b.sales AS budget_sales, b.discount AS budget_discount,
       a.sales AS actual_sales, a.discount AS actual_discount
FROM numbered LEFT JOIN budget b USING (n) LEFT JOIN actual a USING (n)"""

SALES_GAP_PERIODS_SQL = f"""WITH {ALL_CLEAN_CTES},
sold AS (SELECT menu_id, sales_date, SUM(quantity) AS units FROM order_clean WHERE quantity > 0 GROUP BY 1, 2),
firsts AS (SELECT menu_id, MIN(sales_date) AS first_date FROM sold GROUP BY menu_id),
calendar AS (
    SELECT CAST(unnest(generate_series(MIN(sales_date), MAX(sales_date), INTERVAL 1 DAY)) AS DATE) AS day FROM sold
),
idle AS (
    SELECT menu_id, day, day - CAST(row_number() OVER (PARTITION BY menu_id ORDER BY day) AS INTEGER) AS run,
           day NOT IN (SELECT sales_date FROM sold) AS closed
    FROM firsts JOIN calendar ON day > first_date
    WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.menu_id = firsts.menu_id AND s.sales_date = calendar.day)
),
gaps AS (
    SELECT menu_id, MIN(day) AS gap_start, MAX(day) AS gap_end, CAST(COUNT(*) AS INTEGER) AS gap_days,
           CAST(COUNT(*) FILTER (closed) AS INTEGER) AS closed_days
    FROM idle GROUP BY menu_id, run
)
SELECT g.menu_id, gap_start, gap_end, gap_days, gap_end = (SELECT MAX(sales_date) FROM sold) AS is_open, closed_days,
       CAST(COALESCE(SUM(s.units), 0) AS DOUBLE) / 28 * (gap_days - closed_days) AS lost_units
FROM gaps g LEFT JOIN sold s ON s.menu_id = g.menu_id AND s.sales_date BETWEEN gap_start - 28 AND gap_start - 1
GROUP BY g.menu_id, gap_start, gap_end, gap_days, closed_days"""

# The characters with Unicode's White_Space property.
WHITE_SPACE_SQL = ("concat(" + ", ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)) + ")")

MENU_NAME_DRIFT_SQL = f"""WITH versions AS (
    SELECT menu_id, _name AS name, price, cogs, effective_date FROM menu_prices
    UNION SELECT menu_id, _name, price, cogs, effective_date FROM menu_edits
),
whole AS (
    SELECT *, trim(name, {WHITE_SPACE_SQL}) AS trimmed FROM versions
    WHERE name IS NOT NULL AND price IS NOT NULL AND cogs IS NOT NULL AND effective_date IS NOT NULL
),
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM whole o WHERE o.menu_id = w.menu_id AND o.price = w.price AND o.cogs = w.cogs
                      AND o.effective_date = w.effective_date AND o.trimmed = w.trimmed AND o.name <> w.name) AS collides
    FROM whole w
),
spelled AS (
    SELECT menu_id, name, COUNT(*) AS versions, COUNT(*) FILTER (collides) AS colliding_versions,
           COALESCE(list_sort(list(DISTINCT effective_date) FILTER (collides)), []) AS colliding_dates
    FROM marked GROUP BY menu_id, name
)
SELECT menu_id, name, (SELECT COUNT(*) FROM spelled o WHERE o.menu_id = s.menu_id) AS spellings, versions,
       name <> trim(name, {WHITE_SPACE_SQL}) AS outer_space, strlen(name) > length(name) AS non_ascii,
       EXISTS (SELECT 1 FROM spelled o WHERE o.menu_id = s.menu_id AND o.name <> s.name AND lower(o.name) = lower(s.name))
           AS case_twin, colliding_versions, colliding_dates
FROM spelled s"""

_DAILY_TOTALS = f"""SELECT menu_id, year(sales_date) AS year, month(sales_date) AS month, SUM(daily_quantity) AS quantity,
       SUM(daily_sales) AS sales, SUM(daily_profit) AS profit FROM (SELECT * FROM daily_sales) GROUP BY 1, 2, 3"""

MENU_CORRECTED_CTE = f"""{MENU_CLEAN_CTE.replace("menu_clean AS", "menu_before AS")},
edits AS (
    SELECT * FROM menu_edits
    WHERE _name IS NOT NULL AND price IS NOT NULL AND cogs IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY menu_id, effective_date ORDER BY edited_at DESC, edit_id DESC) = 1
),
menu_clean AS (
    SELECT * FROM menu_before m
    WHERE NOT EXISTS (SELECT 1 FROM edits e WHERE e.menu_id = m.menu_id AND e.effective_date = m.effective_date)
    UNION ALL SELECT menu_id, _name, price, cogs, effective_date FROM edits
)"""

APPLY_MENU_CORRECTIONS_SQL = f"""WITH totals_before AS (
    WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE}, {DAILY_SALES_CTE} {_DAILY_TOTALS}
),
totals_after AS (
    WITH {ORDER_CLEAN_CTE}, {MENU_CORRECTED_CTE}, {PROMOTION_CLEAN_CTE}, {PROMOTED_LINES_CTE}, {DAILY_SALES_CTE}
    {_DAILY_TOTALS}
)
SELECT menu_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(COALESCE(b.quantity, 0) AS BIGINT) AS quantity_before, CAST(COALESCE(a.quantity, 0) AS BIGINT) AS quantity_after,
       COALESCE(b.sales, 0) AS sales_before, COALESCE(a.sales, 0) AS sales_after,
       COALESCE(b.profit, 0) AS profit_before, COALESCE(a.profit, 0) AS profit_after
FROM totals_before b FULL JOIN totals_after a USING (menu_id, year, month)
WHERE COALESCE(b.quantity, 0) <> COALESCE(a.quantity, 0) OR COALESCE(b.sales, 0) <> COALESCE(a.sales, 0)
   OR COALESCE(b.profit, 0) <> COALESCE(a.profit, 0)"""
