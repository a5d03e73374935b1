"""Reference SQL (DuckDB) for staging, publishing, refreshing and checking
the warehouse tables: what each job reports, from the raw tables as views."""

from tillroll.plans.reference_sql import (CLEAN_MENU_SQL, CLEAN_ORDERS_SQL, CLEAN_PROMOTIONS_SQL,
                                          DAILY_SALES_SQL, MTD_SALES_SQL, PERIOD_DIMENSION_SQL, WEEKLY_SALES_SQL)

_TABLES = {
    "order_clean": CLEAN_ORDERS_SQL,
    "menu_clean": CLEAN_MENU_SQL,
    "promotion_clean": CLEAN_PROMOTIONS_SQL,
    "period_clean": PERIOD_DIMENSION_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "weekly_sales": WEEKLY_SALES_SQL,
    "mtd_sales": MTD_SALES_SQL,
}


def _counts(names: dict[str, str]) -> str:
    """``table_name, row_count`` for each ``{label: table}``."""
    return "\nUNION ALL\n".join(
        f"SELECT '{label}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({_TABLES[t]})"
        for label, t in names.items())


STAGE_TABLES_SQL = _counts({t: t for t in ("order_clean", "menu_clean", "promotion_clean", "period_clean")})

PUBLISH_MARTS_SQL = _counts({t: t for t in ("daily_sales", "weekly_sales", "mtd_sales")})

_REFRESHED = {f"staging.{t}": t for t in ("order_clean", "menu_clean", "promotion_clean", "period_clean")}
_REFRESHED.update({f"{layer}.{t}": t for layer in ("marts", "published")
                   for t in ("daily_sales", "weekly_sales", "mtd_sales")})

REFRESH_WAREHOUSE_SQL = _counts(_REFRESHED)

REFRESH_IDEMPOTENCE_SQL = f"""SELECT table_name, row_count AS rows_first, row_count AS rows_second,
       true AS identical
FROM ({REFRESH_WAREHOUSE_SQL})"""


def _check(label: str, table: str, key: list[str]) -> str:
    nulls = " + ".join(f"CAST({k} IS NULL AS BIGINT)" for k in key)
    keys = ", ".join(key)
    return f"""SELECT '{label}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COALESCE(SUM({nulls}), 0) AS BIGINT) AS null_cells,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {keys} FROM ({_TABLES[table]}))) AS BIGINT)
           AS duplicate_keys,
       COUNT(*) > 0 AND COALESCE(SUM({nulls}), 0) = 0
           AND COUNT(*) = (SELECT COUNT(*) FROM (SELECT DISTINCT {keys} FROM ({_TABLES[table]}))) AS passed
FROM ({_TABLES[table]})"""


CHECK_OUTPUT_SQL = "\nUNION ALL\n".join([
    _check("order_clean", "order_clean", ["order_id", "menu_id", "sales_date"]),
    _check("period_clean", "period_clean", ["sales_date"]),
    _check("daily_sales", "daily_sales", ["sales_date", "menu_id"]),
    _check("weekly_sales", "weekly_sales", ["weekly_sales_id"]),
    _check("mtd_sales", "mtd_sales", ["sales_date", "menu_id"]),
])

PREVIEW_TABLE_SQL = f"SELECT * FROM ({DAILY_SALES_SQL}) ORDER BY sales_id LIMIT 100"

REPLACE_TABLE_ROUNDTRIP_SQL = "SELECT * FROM order_lines"

