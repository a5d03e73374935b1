"""Reference SQL (DuckDB) for the margin reports and the check of loads, over
the raw tables as views."""

from tillroll.plans.reference_sql import MENU_CLEAN_CTE, ORDER_CLEAN_CTE

MONTHLY_ITEMS_CTE = f"""{ORDER_CLEAN_CTE}, {MENU_CLEAN_CTE},
priced AS (
    SELECT o.*, (SELECT {{'price': m.price, 'cogs': m.cogs}} FROM menu_clean m
                 WHERE m.menu_id = o.menu_id AND m.effective_date <= o.sales_date
                 ORDER BY m.effective_date DESC, m.price DESC, m.cogs DESC LIMIT 1) AS v
    FROM order_clean o
),
items AS (
    SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month, menu_id,
           CAST(SUM(quantity) AS HUGEINT) AS q, CAST(SUM(quantity * v.price) * 100 AS HUGEINT) AS s,
           CAST(SUM(quantity * v.cogs) * 100 AS HUGEINT) AS c
    FROM priced WHERE v IS NOT NULL GROUP BY ALL
)"""

MENU_ENGINEERING_SQL = f"""WITH {MONTHLY_ITEMS_CTE},
months AS (SELECT year, month, COUNT(*) AS n, SUM(q) AS q_all, SUM(s - c) AS m_all FROM items WHERE q > 0 GROUP BY ALL),
judged AS (
    SELECT *, 10 * q * n >= 7 * q_all AS popular, (s - c) * q_all >= m_all * q AS profitable
    FROM items JOIN months USING (year, month) WHERE q > 0
)
SELECT year, month, menu_id, CAST(q AS BIGINT) AS units, CAST(s - c AS DECIMAL(38,2)) / 100 AS margin,
       CAST(s - c AS DOUBLE) / 100 / q AS unit_margin,
       CASE WHEN popular AND profitable THEN 'star' WHEN popular THEN 'plowhorse' WHEN profitable THEN 'puzzle' ELSE 'dog' END AS class
FROM judged"""

PROFIT_BRIDGE_SQL = f"""WITH {MONTHLY_ITEMS_CTE},
pairs AS (
    SELECT year, month, menu_id, COALESCE(a.q, 0) AS q, COALESCE(a.s, 0) AS s, COALESCE(a.c, 0) AS c,
           COALESCE(b.q, 0) AS q0, COALESCE(b.s, 0) AS s0, COALESCE(b.c, 0) AS c0
    FROM items a FULL JOIN (SELECT year + 1 AS year, month, menu_id, q, s, c FROM items) b USING (year, month, menu_id)
),
compared AS (
    SELECT *, q > 0 AND q0 > 0 AS both_sold, (q - q0) * (s0 - c0) AS v, s * q0 - s0 * q AS p FROM pairs
    WHERE (year, month) IN (SELECT (year, month) FROM items) AND (year - 1, month) IN (SELECT (year, month) FROM items)
),
effects AS (
    SELECT *, (s - c) - (s0 - c0) AS change,
           CASE WHEN both_sold THEN sign(v) * ((2 * abs(v) + q0) // (2 * q0)) ELSE 0 END AS volume,
           CASE WHEN both_sold THEN sign(p) * ((2 * abs(p) + q0) // (2 * q0)) ELSE 0 END AS price
    FROM compared
)
SELECT year, month, menu_id, (s0 - c0) / 100 AS profit_before, (s - c) / 100 AS profit_after, volume / 100 AS volume_effect,
       price / 100 AS price_effect, CASE WHEN both_sold THEN change - volume - price ELSE 0 END / 100 AS cost_effect,
       CASE WHEN both_sold THEN 0 ELSE change END / 100 AS assortment_effect
FROM effects"""

LOAD_RECONCILIATION_SQL = """WITH rows AS (
    SELECT row_index, order_id, menu_id, TRY_CAST(TRY_CAST(trim(quantity) AS DECIMAL(38,6)) AS BIGINT) AS quantity,
           CAST(COALESCE(TRY_STRPTIME(trim(sales_date), '%Y-%m-%d'), TRY_STRPTIME(trim(sales_date), '%Y-%m-%d %H:%M:%S'),
                         TRY_STRPTIME(trim(sales_date), '%m/%d/%Y'), TRY_STRPTIME(trim(sales_date), '%Y/%m/%d')) AS DATE) AS day
    FROM order_lines
),
arrived AS (
    SELECT row_index, COUNT(*) AS copies, COUNT(DISTINCT {'o': order_id, 'm': menu_id, 'q': quantity, 'd': day}) > 1 AS conflicts
    FROM rows GROUP BY row_index
),
claims AS (
    SELECT a.*, l.load_id, COUNT(l.load_id) OVER (PARTITION BY row_index) > 1 AS shared
    FROM arrived a LEFT JOIN order_loads l ON row_index BETWEEN first_row AND last_row
),
counted AS (
    SELECT load_id, COUNT(*) AS arrived_rows, SUM(copies - 1) AS repeated_rows, COUNT(*) FILTER (conflicts) AS conflicting_rows,
           COUNT(*) FILTER (shared) AS shared_rows
    FROM claims GROUP BY load_id
)
SELECT load_id, loaded_at, GREATEST(last_row - first_row + 1, 0) AS expected_rows, COALESCE(arrived_rows, 0) AS arrived_rows,
       GREATEST(last_row - first_row + 1, 0) - COALESCE(arrived_rows, 0) AS missing_rows,
       CAST(COALESCE(repeated_rows, 0) AS BIGINT) AS repeated_rows, COALESCE(conflicting_rows, 0) AS conflicting_rows,
       COALESCE(shared_rows, 0) AS shared_rows
FROM order_loads LEFT JOIN counted USING (load_id)
UNION ALL SELECT NULL, NULL, 0, arrived_rows, 0, CAST(repeated_rows AS BIGINT), conflicting_rows, 0 FROM counted WHERE load_id IS NULL"""
