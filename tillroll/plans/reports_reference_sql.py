"""Reference SQL for the reports, in DuckDB's dialect, over the raw tables
as views ``order_lines``, ``menu_prices`` and ``promotion_sheet``.

Each constant states what the report of the same name returns, written the
plain way (self-joins, global windows, ``BETWEEN``) so it checks the Spark
plans independently.
"""

from tillroll.plans.reference_sql import (ALL_CLEAN_CTES, DAILY_PREFIX, MENU_CLEAN_CTE, ORDER_CLEAN_CTE,
                                          PROMOTED_LINES_CTE, PROMOTION_CLEAN_CTE)

MARGIN_BY_ITEM_MONTH_SQL = f"""{DAILY_PREFIX}
SELECT menu_id, CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month,
       CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(daily_cogs) AS DECIMAL(38,2)) AS cogs,
       CAST(SUM(discount_value) AS DECIMAL(38,6)) AS discount,
       CAST(SUM(daily_profit) AS DECIMAL(38,6)) AS profit,
       CASE WHEN SUM(daily_sales) <> 0
            THEN CAST(SUM(daily_sales) - SUM(daily_cogs) AS DOUBLE) / CAST(SUM(daily_sales) AS DOUBLE) END
           AS gross_margin,
       CASE WHEN SUM(daily_sales) <> 0
            THEN CAST(SUM(daily_profit) AS DOUBLE) / CAST(SUM(daily_sales) AS DOUBLE) END AS net_margin
FROM daily_sales
GROUP BY 1, 2, 3"""

MONTHLY_ITEM_SHARE_SQL = f"""{DAILY_PREFIX},
m AS (
    SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month, menu_id,
           CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS month_sales
    FROM daily_sales GROUP BY 1, 2, 3
)
SELECT year, month, menu_id, month_sales,
       CASE WHEN SUM(month_sales) OVER (PARTITION BY year, month) <> 0
            THEN CAST(month_sales AS DOUBLE) / CAST(SUM(month_sales) OVER (PARTITION BY year, month) AS DOUBLE)
       END AS share
FROM m"""

TOP_ITEMS_BY_MONTH_SQL = f"""{DAILY_PREFIX},
m AS (
    SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month, menu_id,
           CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS month_sales,
           CAST(SUM(daily_quantity) AS BIGINT) AS month_quantity
    FROM daily_sales GROUP BY 1, 2, 3
),
r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY month_sales DESC, menu_id) AS INTEGER)
              AS rank
    FROM m
)
SELECT year, month, rank, menu_id, month_sales, month_quantity FROM r WHERE rank <= 10"""

ROLLING_7DAY_SALES_SQL = f"""{DAILY_PREFIX}
SELECT a.sales_date, a.menu_id,
       CAST(SUM(b.daily_sales) AS DECIMAL(38,2)) AS sales_7d,
       CAST(SUM(b.daily_quantity) AS BIGINT) AS quantity_7d,
       CAST(COUNT(*) AS INTEGER) AS days_with_sales
FROM daily_sales a
JOIN daily_sales b ON a.menu_id = b.menu_id AND b.sales_date BETWEEN a.sales_date - 6 AND a.sales_date
GROUP BY a.sales_date, a.menu_id"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""{DAILY_PREFIX},
m AS (
    SELECT menu_id, CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month,
           CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS month_sales
    FROM daily_sales GROUP BY 1, 2, 3
)
SELECT a.menu_id, a.year, a.month, a.month_sales, b.month_sales AS prior_year_sales,
       CASE WHEN b.month_sales <> 0 THEN CAST(a.month_sales AS DOUBLE) / CAST(b.month_sales AS DOUBLE) - 1 END
           AS yoy_change
FROM m a LEFT JOIN m b ON a.menu_id = b.menu_id AND a.month = b.month AND b.year = a.year - 1"""

WEEK_OVER_WEEK_GROWTH_SQL = f"""{DAILY_PREFIX},
w AS (
    SELECT menu_id, CAST(date_trunc('week', sales_date) AS DATE) AS week_start,
           CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS week_sales
    FROM daily_sales GROUP BY 1, 2
)
SELECT a.menu_id, a.week_start, a.week_sales, b.week_sales AS prev_week_sales,
       CASE WHEN b.week_sales <> 0 THEN CAST(a.week_sales AS DOUBLE) / CAST(b.week_sales AS DOUBLE) - 1 END
           AS growth
FROM w a LEFT JOIN w b ON a.menu_id = b.menu_id AND b.week_start = a.week_start - 7"""

YTD_SALES_SQL = f"""{DAILY_PREFIX}
SELECT CAST(year(sales_date) AS INTEGER) AS year, sales_date, menu_id,
       CAST(SUM(daily_quantity) OVER w AS BIGINT) AS ytd_quantity,
       CAST(SUM(daily_sales) OVER w AS DECIMAL(38,2)) AS ytd_sales,
       CAST(SUM(daily_profit) OVER w AS DECIMAL(38,6)) AS ytd_profit
FROM daily_sales
WINDOW w AS (PARTITION BY menu_id, year(sales_date) ORDER BY sales_date)"""

ABC_CLASSIFICATION_SQL = f"""{DAILY_PREFIX},
t AS (
    SELECT menu_id, CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS total_sales FROM daily_sales GROUP BY menu_id
),
c AS (
    SELECT menu_id, total_sales,
           CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, menu_id) AS INTEGER) AS position,
           CAST(SUM(total_sales) OVER (ORDER BY total_sales DESC, menu_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(SUM(total_sales) OVER () AS DOUBLE) AS cumulative_share
    FROM t
)
SELECT *, CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END
          AS class
FROM c"""

WEEKDAY_SALES_PIVOT_SQL = f"""{DAILY_PREFIX}
SELECT menu_id,
       CAST(COALESCE(SUM(daily_sales) FILTER (WHERE isodow(sales_date) = 1), 0) AS DECIMAL(38,2)) AS mon,
       CAST(COALESCE(SUM(daily_sales) FILTER (WHERE isodow(sales_date) = 2), 0) AS DECIMAL(38,2)) AS tue,
       CAST(COALESCE(SUM(daily_sales) FILTER (WHERE isodow(sales_date) = 3), 0) AS DECIMAL(38,2)) AS wed,
       CAST(COALESCE(SUM(daily_sales) FILTER (WHERE isodow(sales_date) = 4), 0) AS DECIMAL(38,2)) AS thu,
       CAST(COALESCE(SUM(daily_sales) FILTER (WHERE isodow(sales_date) = 5), 0) AS DECIMAL(38,2)) AS fri,
       CAST(COALESCE(SUM(daily_sales) FILTER (WHERE isodow(sales_date) = 6), 0) AS DECIMAL(38,2)) AS sat,
       CAST(COALESCE(SUM(daily_sales) FILTER (WHERE isodow(sales_date) = 7), 0) AS DECIMAL(38,2)) AS sun
FROM daily_sales GROUP BY menu_id"""

SALES_ROLLUP_CUBE_SQL = f"""{DAILY_PREFIX},
d AS (
    SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month, *
    FROM daily_sales
)
SELECT 'item' AS level, year, month, menu_id, CAST(SUM(daily_quantity) AS BIGINT) AS quantity,
       CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS sales, CAST(SUM(daily_profit) AS DECIMAL(38,6)) AS profit
FROM d GROUP BY year, month, menu_id
UNION ALL
SELECT 'month', year, month, NULL, CAST(SUM(daily_quantity) AS BIGINT), CAST(SUM(daily_sales) AS DECIMAL(38,2)),
       CAST(SUM(daily_profit) AS DECIMAL(38,6))
FROM d GROUP BY year, month
UNION ALL
SELECT 'year', year, NULL, NULL, CAST(SUM(daily_quantity) AS BIGINT), CAST(SUM(daily_sales) AS DECIMAL(38,2)),
       CAST(SUM(daily_profit) AS DECIMAL(38,6))
FROM d GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(SUM(daily_quantity) AS BIGINT), CAST(SUM(daily_sales) AS DECIMAL(38,2)),
       CAST(SUM(daily_profit) AS DECIMAL(38,6))
FROM d"""

RECONCILED_WEEKLY_SALES_SQL = f"""{DAILY_PREFIX}
SELECT CAST(date_trunc('week', sales_date) AS DATE) AS week_start,
       CAST(year(CAST(date_trunc('week', sales_date) AS DATE)) AS INTEGER) AS year, menu_id,
       CAST(SUM(daily_quantity) AS BIGINT) AS weekly_quantity,
       CAST(SUM(daily_sales) AS DECIMAL(38,2)) AS weekly_sales,
       CAST(SUM(daily_cogs) AS DECIMAL(38,2)) AS weekly_cogs,
       CAST(SUM(discount_value) AS DECIMAL(38,6)) AS weekly_discount,
       CAST(SUM(daily_profit) AS DECIMAL(38,6)) AS weekly_profit
FROM daily_sales GROUP BY 1, 3"""

SALES_ANOMALY_FLAGS_SQL = f"""{DAILY_PREFIX},
prior AS (
    SELECT d.sales_date, d.menu_id, d.daily_quantity, k,
           CAST(COALESCE(p.daily_quantity, 0) AS DOUBLE) AS q
    FROM daily_sales d
    CROSS JOIN range(1, 29) AS r(k)
    LEFT JOIN daily_sales p ON p.menu_id = d.menu_id AND p.sales_date = d.sales_date - CAST(k AS INTEGER)
),
med AS (
    SELECT sales_date, menu_id, daily_quantity, median(q) AS baseline_median FROM prior GROUP BY 1, 2, 3
),
mad AS (
    SELECT p.sales_date, p.menu_id, median(abs(p.q - m.baseline_median)) AS mad
    FROM prior p JOIN med m ON p.sales_date = m.sales_date AND p.menu_id = m.menu_id
    GROUP BY 1, 2
),
scored AS (
    SELECT m.sales_date, m.menu_id, m.daily_quantity, CAST(m.baseline_median AS DOUBLE) AS baseline_median,
           CAST(a.mad AS DOUBLE) AS mad,
           CASE WHEN a.mad <> 0 THEN (m.daily_quantity - m.baseline_median) / (1.4826 * a.mad) END AS score
    FROM med m JOIN mad a ON m.sales_date = a.sales_date AND m.menu_id = a.menu_id
)
SELECT *, COALESCE(abs(score) > 3.5, false) AS is_anomaly FROM scored"""

PROMOTION_DISCOUNT_BY_DAY_SQL = f"""WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE}
SELECT sales_date, promotion_id, CAST(COUNT(*) AS BIGINT) AS line_copies,
       CAST(SUM(line_sales) AS DECIMAL(38,2)) AS discounted_sales,
       CAST(SUM(line_discount) AS DECIMAL(38,6)) AS discount,
       CAST(COUNT(DISTINCT menu_id) AS BIGINT) AS items
FROM promoted_lines WHERE promotion_id IS NOT NULL GROUP BY 1, 2"""

DISCOUNT_CAP_HITS_SQL = f"""WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE}
SELECT promotion_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(CASE WHEN CAST(line_sales AS DECIMAL(24,2)) * disc_value > max_disc THEN 1 ELSE 0 END) AS BIGINT)
           AS capped_lines,
       CAST(SUM(CASE WHEN CAST(line_sales AS DECIMAL(24,2)) * disc_value > max_disc THEN 1 ELSE 0 END) AS DOUBLE)
           / COUNT(*) AS cap_hit_share,
       CAST(SUM(line_discount) AS DECIMAL(38,6)) AS total_discount
FROM promoted_lines WHERE promotion_id IS NOT NULL GROUP BY 1"""

MART_CONSISTENCY_CHECK_SQL = """SELECT * FROM (VALUES ('mtd_month_end', CAST(0 AS BIGINT)),
    ('weekly_totals', CAST(0 AS BIGINT)), ('daily_ids', CAST(0 AS BIGINT)), ('weekly_ids', CAST(0 AS BIGINT)),
    ('mtd_ids', CAST(0 AS BIGINT))) AS t("check", failures)"""

# Latest version per line: greatest effective date on or before the sale,
# then the highest price, then the highest cogs.
LATEST_PRICED_LINES_CTE = """
latest_priced AS (
    SELECT o.order_id, o.menu_id, o.sales_date, o.quantity, m.effective_date, m.price, m.cogs,
           ROW_NUMBER() OVER (PARTITION BY o.order_id, o.menu_id, o.sales_date
                              ORDER BY m.effective_date DESC, m.price DESC, m.cogs DESC) AS pick
    FROM order_clean o
    JOIN menu_clean m ON o.menu_id = m.menu_id AND o.sales_date >= m.effective_date
)"""

LATEST_PRICE_DAILY_SALES_SQL = f"""WITH {ALL_CLEAN_CTES}, {LATEST_PRICED_LINES_CTE},
lines AS (
    SELECT *, CAST(quantity * price AS DECIMAL(38,2)) AS line_sales,
           CAST(quantity * cogs AS DECIMAL(38,2)) AS line_cogs
    FROM latest_priced WHERE pick = 1
),
promoted AS (
    SELECT l.*, p.id AS promotion_id,
           CASE WHEN p.id IS NOT NULL
                THEN LEAST(CAST(l.line_sales AS DECIMAL(24,2)) * p.disc_value, p.max_disc) END AS line_discount
    FROM lines l LEFT JOIN promotion_clean p ON l.sales_date BETWEEN p.start_date AND p.end_date
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales_date, menu_id) AS BIGINT) AS sales_id, sales_date, menu_id,
       CAST(SUM(quantity) AS BIGINT) AS daily_quantity,
       CAST(SUM(line_sales) AS DECIMAL(38,2)) AS daily_sales,
       CAST(SUM(line_cogs) AS DECIMAL(38,2)) AS daily_cogs,
       CAST(SUM(COALESCE(line_discount, 0)) AS DECIMAL(38,6)) AS discount_value,
       CAST(SUM(line_sales - line_cogs) - SUM(COALESCE(line_discount, 0)) AS DECIMAL(38,6)) AS daily_profit
FROM promoted GROUP BY sales_date, menu_id"""

BEST_PROMOTION_DAILY_SALES_SQL = f"""WITH {ALL_CLEAN_CTES},
priced AS (
    SELECT ROW_NUMBER() OVER () AS line_no, o.order_id, o.menu_id, o.sales_date, o.quantity,
           CAST(o.quantity * m.price AS DECIMAL(38,2)) AS line_sales,
           CAST(o.quantity * m.cogs AS DECIMAL(38,2)) AS line_cogs
    FROM order_clean o JOIN menu_clean m ON o.menu_id = m.menu_id AND o.sales_date >= m.effective_date
),
candidates AS (
    SELECT l.*, p.id AS promotion_id,
           CASE WHEN p.id IS NOT NULL
                THEN LEAST(CAST(l.line_sales AS DECIMAL(24,2)) * p.disc_value, p.max_disc) END AS line_discount
    FROM priced l LEFT JOIN promotion_clean p ON l.sales_date BETWEEN p.start_date AND p.end_date
),
best AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line_no ORDER BY line_discount DESC NULLS LAST,
                                 promotion_id DESC NULLS LAST) AS pick
    FROM candidates
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales_date, menu_id) AS BIGINT) AS sales_id, sales_date, menu_id,
       CAST(SUM(quantity) AS BIGINT) AS daily_quantity,
       CAST(SUM(line_sales) AS DECIMAL(38,2)) AS daily_sales,
       CAST(SUM(line_cogs) AS DECIMAL(38,2)) AS daily_cogs,
       CAST(SUM(COALESCE(line_discount, 0)) AS DECIMAL(38,6)) AS discount_value,
       CAST(SUM(line_sales - line_cogs) - SUM(COALESCE(line_discount, 0)) AS DECIMAL(38,6)) AS daily_profit
FROM best WHERE pick = 1 GROUP BY sales_date, menu_id"""

FIRST_LAST_SALE_PER_ITEM_SQL = f"""WITH {ORDER_CLEAN_CTE}, {MENU_CLEAN_CTE},
f AS (SELECT menu_id, MIN(effective_date) AS first_price_date FROM menu_clean GROUP BY menu_id)
SELECT o.menu_id, MIN(sales_date) AS first_sale, MAX(sales_date) AS last_sale,
       CAST(COUNT(DISTINCT sales_date) AS BIGINT) AS active_days,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       ANY_VALUE(f.first_price_date) AS first_price_date,
       ANY_VALUE(f.first_price_date) IS NULL OR MIN(sales_date) < ANY_VALUE(f.first_price_date) AS sold_unpriced
FROM order_clean o LEFT JOIN f ON o.menu_id = f.menu_id
GROUP BY o.menu_id"""

ORDER_BASKETS_CTE = f"""{ORDER_CLEAN_CTE}, {MENU_CLEAN_CTE},
versions AS (
    SELECT o.order_id, o.menu_id, o.sales_date, o.quantity, m.price,
           ROW_NUMBER() OVER (PARTITION BY o.order_id, o.menu_id, o.sales_date
                              ORDER BY m.effective_date DESC NULLS LAST, m.price DESC NULLS LAST) AS pick
    FROM order_clean o
    LEFT JOIN menu_clean m ON o.menu_id = m.menu_id AND o.sales_date >= m.effective_date
),
baskets AS (
    SELECT order_id, MIN(sales_date) AS first_date, CAST(COUNT(*) AS BIGINT) AS lines,
           CAST(COUNT(DISTINCT menu_id) AS BIGINT) AS distinct_items,
           CAST(SUM(quantity) AS BIGINT) AS total_quantity,
           CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS order_value,
           CAST(SUM(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unpriced_lines
    FROM versions WHERE pick = 1 GROUP BY order_id
)"""

ORDER_BASKET_STATS_SQL = f"WITH {ORDER_BASKETS_CTE}\nSELECT * FROM baskets"

ORDER_VALUE_PERCENTILES_SQL = f"""WITH {ORDER_BASKETS_CTE},
v AS (
    SELECT CAST(year(first_date) AS INTEGER) AS year, order_value,
           ROW_NUMBER() OVER (PARTITION BY year(first_date) ORDER BY order_value) AS rk,
           COUNT(*) OVER (PARTITION BY year(first_date)) AS n
    FROM baskets WHERE order_value IS NOT NULL
)
SELECT year, CAST(MAX(n) AS BIGINT) AS orders,
       CAST(MIN(order_value) FILTER (WHERE rk >= ceil(n * 0.5)) AS DECIMAL(38,2)) AS p50,
       CAST(MIN(order_value) FILTER (WHERE rk >= ceil(n * 0.9)) AS DECIMAL(38,2)) AS p90,
       CAST(MIN(order_value) FILTER (WHERE rk >= ceil(n * 0.99)) AS DECIMAL(38,2)) AS p99,
       AVG(CAST(order_value AS DOUBLE)) AS mean_value
FROM v GROUP BY year"""

HEAVY_HITTER_ITEMS_SQL = f"""WITH {ORDER_CLEAN_CTE},
c AS (SELECT menu_id, COUNT(*) AS n FROM order_clean GROUP BY menu_id),
t AS (SELECT SUM(n) AS total FROM c)
SELECT menu_id, CAST(n AS BIGINT) AS approx_lines, CAST(n AS DOUBLE) / total AS share
FROM c, t WHERE n >= 0.01 * total"""

CALENDAR_CTE = """
bounds AS (SELECT MIN(sales_date) AS lo, MAX(sales_date) AS hi FROM order_clean),
calendar AS (
    SELECT CAST(d AS DATE) AS day FROM bounds, range(lo, hi + 1, INTERVAL 1 DAY) AS r(d)
)"""

WEEKDAY_SEASONALITY_INDEX_SQL = f"""WITH {ORDER_CLEAN_CTE}, {CALENDAR_CTE},
items AS (SELECT DISTINCT menu_id FROM order_clean),
units AS (SELECT menu_id, sales_date, SUM(quantity) AS u FROM order_clean GROUP BY 1, 2),
grid AS (
    SELECT i.menu_id, c.day, CAST(COALESCE(u.u, 0) AS DOUBLE) AS u
    FROM items i CROSS JOIN calendar c
    LEFT JOIN units u ON u.menu_id = i.menu_id AND u.sales_date = c.day
),
dow AS (
    SELECT menu_id, CAST(isodow(day) AS INTEGER) AS day_of_week, AVG(u) AS avg_units FROM grid GROUP BY 1, 2
),
overall AS (SELECT menu_id, AVG(u) AS m FROM grid GROUP BY 1)
SELECT d.menu_id, d.day_of_week, d.avg_units, CASE WHEN o.m <> 0 THEN d.avg_units / o.m END AS index
FROM dow d JOIN overall o ON d.menu_id = o.menu_id"""

FULL_CALENDAR_DIMENSION_SQL = f"""WITH {ORDER_CLEAN_CTE}, {CALENDAR_CTE}
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(isodow(day) AS INTEGER) AS day_of_week, strftime(day, '%W') AS monday_week,
       CAST(strftime(CAST(date_trunc('week', day) AS DATE), '%U') AS INTEGER) AS sunday_week,
       CAST(date_trunc('week', day) AS DATE) AS week_start,
       isodow(day) >= 6 AS is_weekend,
       day IN (SELECT sales_date FROM order_clean) AS has_sales
FROM calendar"""

LATE_ORDER_LINES_SQL = """WITH parsed AS (
    SELECT row_index, order_id, menu_id,
           CAST(COALESCE(TRY_STRPTIME(trim(sales_date), '%Y-%m-%d'),
                         TRY_STRPTIME(trim(sales_date), '%Y-%m-%d %H:%M:%S'),
                         TRY_STRPTIME(trim(sales_date), '%m/%d/%Y'),
                         TRY_STRPTIME(trim(sales_date), '%Y/%m/%d')) AS DATE) AS sales_date
    FROM order_lines WHERE sales_date IS NOT NULL
),
hw AS (
    SELECT *, MAX(sales_date) OVER (ORDER BY row_index
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_date
    FROM parsed
)
SELECT row_index, order_id, menu_id, sales_date, high_water_date,
       CAST(high_water_date - sales_date AS INTEGER) AS days_late
FROM hw WHERE high_water_date - sales_date > 7"""

SALES_DATE_FORMS_SQL = """WITH t AS (
    SELECT trim(sales_date) AS s FROM order_lines WHERE sales_date IS NOT NULL
),
f AS (
    SELECT CASE WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}') THEN 'iso'
                WHEN regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN 'iso_time'
                WHEN regexp_full_match(s, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN 'month_first'
                WHEN regexp_full_match(s, '\\d{4}/\\d{2}/\\d{2}') THEN 'year_slash'
                ELSE 'other' END AS form, s
    FROM t
),
p AS (
    SELECT form, CAST(CASE form WHEN 'iso' THEN TRY_STRPTIME(s, '%Y-%m-%d')
                                WHEN 'iso_time' THEN TRY_STRPTIME(s, '%Y-%m-%d %H:%M:%S')
                                WHEN 'month_first' THEN TRY_STRPTIME(s, '%m/%d/%Y')
                                WHEN 'year_slash' THEN TRY_STRPTIME(s, '%Y/%m/%d') END AS DATE) AS d
    FROM f
)
SELECT form, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN form <> 'other' AND d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS invalid,
       MIN(d) AS min_date, MAX(d) AS max_date
FROM p GROUP BY form"""


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        tokens = (f"SUM(CASE WHEN lower(trim({name})) IN ('', 'na', 'n/a', 'null', 'nan') THEN 1 ELSE 0 END)"
                  if is_text else "0")
        parts.append(f"""SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - COUNT({name}) AS BIGINT) AS nulls, CAST(COALESCE({tokens}, 0) AS BIGINT) AS tokens,
       CAST(COUNT(DISTINCT {name}) AS BIGINT) AS distinct_values,
       CAST(MIN({name}) AS VARCHAR) AS min_value, CAST(MAX({name}) AS VARCHAR) AS max_value
FROM {table}""")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("order_lines", [("row_index", False), ("order_id", False), ("menu_id", False),
                                 ("quantity", True), ("sales_date", True)]),
    _profile_sql("menu_prices", [("menu_id", False), ("_name", True), ("price", False), ("cogs", False),
                                 ("effective_date", False)]),
    _profile_sql("promotion_sheet", [("id", False), ("promo_name", True), ("start_date", True),
                                     ("end_date", True), ("disc_value", False), ("max_disc", False)]),
])

QUARANTINE_BAD_ORDER_ROWS_SQL = """WITH typed AS (
    SELECT *, CASE WHEN lower(trim(quantity)) IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL
                   WHEN TRY_CAST(trim(quantity) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(quantity) AS DECIMAL(38,6)))
                   THEN CAST(TRY_CAST(trim(quantity) AS DECIMAL(38,6)) AS BIGINT) END AS q
    FROM order_lines
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, menu_id, q, sales_date ORDER BY row_index) AS copy
    FROM typed
),
flagged AS (
    SELECT row_index, order_id, menu_id, quantity, sales_date,
           CASE WHEN copy > 1 THEN 'duplicate'
                WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN menu_id IS NULL THEN 'missing_menu_id'
                WHEN q IS NULL THEN 'missing_quantity'
                WHEN sales_date IS NULL THEN 'missing_sales_date' END AS reason
    FROM ranked
)
SELECT * FROM flagged WHERE reason IS NOT NULL"""

ORDER_LINE_AUDIT_SQL = f"""WITH {ALL_CLEAN_CTES},
dist AS (SELECT COUNT(*) AS n,
                SUM(CASE WHEN order_id IS NOT NULL AND menu_id IS NOT NULL AND quantity IS NOT NULL
                         AND sales_date IS NOT NULL THEN 1 ELSE 0 END) AS complete
         FROM order_distinct),
v AS (
    SELECT o.order_id, o.menu_id, o.sales_date,
           (SELECT COUNT(*) FROM menu_clean m WHERE m.menu_id = o.menu_id AND m.effective_date <= o.sales_date)
               AS versions,
           (SELECT COUNT(*) FROM promotion_clean p WHERE o.sales_date BETWEEN p.start_date AND p.end_date)
               AS promos
    FROM order_clean o
)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
    SELECT 'raw_rows' AS metric, (SELECT COUNT(*) FROM order_lines) AS value
    UNION ALL SELECT 'duplicate_rows', (SELECT COUNT(*) FROM order_lines) - (SELECT n FROM dist)
    UNION ALL SELECT 'incomplete_rows', (SELECT n - complete FROM dist)
    UNION ALL SELECT 'clean_rows', (SELECT COUNT(*) FROM order_clean)
    UNION ALL SELECT 'unpriced_lines', (SELECT COUNT(*) FROM v WHERE versions = 0)
    UNION ALL SELECT 'multi_priced_lines', (SELECT COUNT(*) FROM v WHERE versions >= 2)
    UNION ALL SELECT 'unpromoted_lines', (SELECT COUNT(*) FROM v WHERE versions > 0 AND promos = 0)
    UNION ALL SELECT 'multi_promoted_lines', (SELECT COUNT(*) FROM v WHERE versions > 0 AND promos >= 2)
)"""

MENU_PRICE_HISTORY_SQL = f"""WITH {MENU_CLEAN_CTE}
SELECT m.menu_id, m.name, m.price, m.cogs, m.effective_date AS valid_from,
       (SELECT MIN(n.effective_date) FROM menu_clean n
        WHERE n.menu_id = m.menu_id AND n.effective_date > m.effective_date) - 1 AS valid_to,
       (SELECT MIN(n.effective_date) FROM menu_clean n
        WHERE n.menu_id = m.menu_id AND n.effective_date > m.effective_date) IS NULL AS is_current
FROM menu_clean m"""

PRICE_CHANGE_IMPACT_SQL = f"""WITH {ORDER_CLEAN_CTE}, {MENU_CLEAN_CTE},
d AS (SELECT menu_id, effective_date, MAX(price) AS new_price FROM menu_clean GROUP BY 1, 2),
c AS (
    SELECT a.menu_id, a.effective_date, a.new_price,
           (SELECT MAX(b.effective_date) FROM d b WHERE b.menu_id = a.menu_id AND b.effective_date < a.effective_date)
               AS prev_date
    FROM d a
)
SELECT c.menu_id, c.effective_date, p.new_price AS old_price, c.new_price,
       CAST(COALESCE((SELECT SUM(quantity) FROM order_clean o WHERE o.menu_id = c.menu_id
                      AND o.sales_date >= c.effective_date - 28 AND o.sales_date < c.effective_date), 0) AS BIGINT)
           AS units_before,
       CAST(COALESCE((SELECT SUM(quantity) FROM order_clean o WHERE o.menu_id = c.menu_id
                      AND o.sales_date >= c.effective_date AND o.sales_date <= c.effective_date + 27), 0) AS BIGINT)
           AS units_after
FROM c JOIN d p ON p.menu_id = c.menu_id AND p.effective_date = c.prev_date"""

PROMOTION_CALENDAR_SQL = f"""WITH {PROMOTION_CLEAN_CTE},
days AS (
    SELECT CAST(d AS DATE) AS day, p.*
    FROM promotion_clean p, range(p.start_date, p.end_date + 1, INTERVAL 1 DAY) AS r(d)
    WHERE p.start_date <= p.end_date
)
SELECT day, list_sort(list(DISTINCT id)) AS promotion_ids, CAST(COUNT(*) AS BIGINT) AS active_promotions,
       MAX(disc_value) AS max_rate, MAX(max_disc) AS max_cap
FROM days GROUP BY day"""

PROMOTION_OVERLAP_REPORT_SQL = f"""WITH {PROMOTION_CLEAN_CTE},
p AS (SELECT ROW_NUMBER() OVER () AS rn, * FROM promotion_clean WHERE start_date <= end_date)
SELECT a.id AS id_a, b.id AS id_b, greatest(a.start_date, b.start_date) AS overlap_start,
       least(a.end_date, b.end_date) AS overlap_end,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days,
       greatest(a.disc_value, b.disc_value) AS combined_max_rate
FROM p a JOIN p b ON a.rn <> b.rn AND (a.id < b.id OR (a.id = b.id AND a.rn < b.rn))
     AND a.start_date <= b.end_date AND b.start_date <= a.end_date"""

PROMOTION_EFFECTIVENESS_SQL = f"""WITH {ORDER_BASKETS_CTE}, {PROMOTION_CLEAN_CTE},
day_sales AS (
    SELECT sales_date, SUM(quantity * price) AS s FROM versions WHERE pick = 1 AND price IS NOT NULL GROUP BY 1
),
flagged AS (
    SELECT d.*, EXISTS (SELECT 1 FROM promotion_clean p WHERE d.sales_date BETWEEN p.start_date AND p.end_date)
                AS promo
    FROM day_sales d
),
promos AS (SELECT id, start_date, end_date FROM promotion_clean WHERE start_date <= end_date),
stats AS (
SELECT p.id, p.start_date, p.end_date,
       CAST((SELECT COUNT(*) FROM flagged f WHERE f.sales_date BETWEEN p.start_date AND p.end_date) AS INTEGER)
           AS promo_days,
       (SELECT AVG(CAST(s AS DOUBLE)) FROM flagged f WHERE f.sales_date BETWEEN p.start_date AND p.end_date)
           AS promo_avg,
       CAST((SELECT COUNT(*) FROM flagged f WHERE f.sales_date >= p.start_date - 28
             AND f.sales_date < p.start_date AND NOT f.promo) AS INTEGER) AS base_days,
       (SELECT AVG(CAST(s AS DOUBLE)) FROM flagged f WHERE f.sales_date >= p.start_date - 28
        AND f.sales_date < p.start_date AND NOT f.promo) AS base_avg
FROM promos p
)
SELECT id, start_date, end_date, promo_days, promo_avg, base_days, base_avg,
       promo_avg / NULLIF(base_avg, 0) - 1 AS lift
FROM stats"""

PRICED_ORDER_LINES_SQL = f"""WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE}
SELECT order_id, menu_id, sales_date, quantity, effective_date, price, cogs, line_sales, line_cogs,
       line_gross_profit
FROM priced_lines"""

PROMOTED_ORDER_LINES_SQL = f"""WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE}
SELECT order_id, menu_id, sales_date, quantity, effective_date, line_sales, line_cogs, promotion_id,
       disc_value, max_disc, line_discount
FROM promoted_lines"""

DAILY_ITEM_AGGREGATE_SQL = f"""WITH {ALL_CLEAN_CTES}, {PROMOTED_LINES_CTE}
SELECT sales_date, menu_id, CAST(year(sales_date) AS INTEGER) AS year,
       CAST(month(sales_date) AS INTEGER) AS month, CAST(date_trunc('week', sales_date) AS DATE) AS week_start,
       CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(SUM(line_sales) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(line_cogs) AS DECIMAL(38,2)) AS cogs,
       CAST(SUM(line_sales - line_cogs) AS DECIMAL(38,2)) AS gross_profit,
       CAST(SUM(COALESCE(line_discount, 0)) AS DECIMAL(38,6)) AS discount,
       CAST(COALESCE(MAX(promotion_id), 0) AS BIGINT) AS promotion_id
FROM promoted_lines GROUP BY sales_date, menu_id"""

WEEKLY_PROMOTION_TERMS_SQL = f"""WITH {ORDER_CLEAN_CTE}, {PROMOTION_CLEAN_CTE},
weeks AS (SELECT DISTINCT CAST(date_trunc('week', sales_date) AS DATE) AS week_start FROM order_clean)
SELECT w.week_start, MAX(p.disc_value) AS max_rate, MAX(p.max_disc) AS max_cap,
       CAST(COUNT(*) AS BIGINT) AS promotions
FROM weeks w JOIN promotion_clean p ON w.week_start BETWEEN p.start_date AND p.end_date
GROUP BY w.week_start"""
