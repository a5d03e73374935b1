"""Reference SQL (DuckDB) for the basket analyses, over the raw tables as
views; pairs are found the plain way, by a self-join of baskets, and
components by recursive reachability."""

from tillroll.plans.reference_sql import ORDER_CLEAN_CTE

# Per pair of items in a common basket: baskets with both, support,
# confidence and lift.
PAIR_STATS_CTE = """
basket_items AS (SELECT DISTINCT order_id, menu_id FROM order_clean WHERE quantity > 0),
basket_total AS (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS n FROM basket_items),
item_baskets AS (SELECT menu_id, COUNT(*) AS k FROM basket_items GROUP BY menu_id),
pairs AS (
    SELECT x.menu_id AS item_a, y.menu_id AS item_b, CAST(COUNT(*) AS BIGINT) AS together
    FROM basket_items x JOIN basket_items y ON x.order_id = y.order_id AND x.menu_id < y.menu_id
    GROUP BY 1, 2
),
pair_stats AS (
    SELECT item_a, item_b, together, together / n AS support,
           together / CAST(ca.k AS DOUBLE) AS confidence_a_b,
           together * n / (CAST(ca.k AS DOUBLE) * cb.k) AS lift
    FROM pairs, basket_total, item_baskets ca, item_baskets cb
    WHERE ca.menu_id = item_a AND cb.menu_id = item_b
)"""

ITEM_PAIR_COOCCURRENCE_SQL = f"""WITH {ORDER_CLEAN_CTE}, {PAIR_STATS_CTE}
SELECT item_a, item_b, together, support, confidence_a_b, lift FROM pair_stats"""

CO_PURCHASE_COMPONENTS_SQL = f"""WITH RECURSIVE {ORDER_CLEAN_CTE}, {PAIR_STATS_CTE},
links AS (
    SELECT item_a AS src, item_b AS dst FROM pair_stats WHERE together >= 20 AND lift >= 1.5
    UNION SELECT item_b, item_a FROM pair_stats WHERE together >= 20 AND lift >= 1.5
),
reach(src, dst) AS (
    SELECT src, src FROM links
    UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
components AS (SELECT src AS menu_id, MIN(dst) AS component_id FROM reach GROUP BY src)
SELECT menu_id, component_id, CAST(COUNT(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM components"""

# Frequent item sets level by level: every frequent set is extended by each
# larger item of the baskets containing it, and kept while it stays frequent.
FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {ORDER_CLEAN_CTE},
basket_items AS (SELECT DISTINCT order_id, menu_id FROM order_clean WHERE quantity > 0),
basket_sets AS (SELECT order_id, list(menu_id) AS items FROM basket_items GROUP BY order_id),
total AS (SELECT COUNT(*) AS n FROM basket_sets),
frequent(items, baskets) AS (
    SELECT [menu_id], COUNT(*) FROM basket_items GROUP BY menu_id
    HAVING COUNT(*) >= 0.005 * (SELECT n FROM total)
    UNION ALL
    SELECT list_append(f.items, x.menu_id), COUNT(*)
    FROM frequent f JOIN basket_sets b ON list_has_all(b.items, f.items)
    JOIN basket_items x ON x.order_id = b.order_id AND x.menu_id > f.items[-1]
    GROUP BY f.items, x.menu_id
    HAVING COUNT(*) >= 0.005 * (SELECT n FROM total)
)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(baskets AS BIGINT) AS baskets,
       baskets / (SELECT CAST(n AS DOUBLE) FROM total) AS support
FROM frequent"""
