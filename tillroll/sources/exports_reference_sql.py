"""Reference SQL, in DuckDB's dialect, for reading order exports.

Each statement reads the table of exported files as a view named
``order_exports`` (``file_name``, ``body``) and states what the readers in
:mod:`tillroll.sources.exports` return.
"""

# The files with their lines (mark and line ends removed) and normalised
# header names.
EXPORT_LINES_CTE = """
export_text AS (
    SELECT file_name, body, regexp_replace(body, '^' || chr(65279), '') AS text FROM order_exports
),
export_lines AS (
    SELECT file_name, body, text,
           list_transform(string_split(text, chr(10)), lambda x: regexp_replace(x, chr(13) || '$', '')) AS lines
    FROM export_text
)"""

HEADER_DRIFT_REPORT_SQL = f"""WITH {EXPORT_LINES_CTE},
headers AS (
    SELECT *, lines[1] AS header,
           list_transform(string_split(lines[1], ',')[2:], lambda x: lower(replace(trim(x), ' ', '_'))) AS cols
    FROM export_lines
)
SELECT file_name, starts_with(body, chr(65279)) AS has_bom,
       CASE WHEN ends_with(split_part(text, chr(10), 1), chr(13)) THEN 'CRLF' ELSE 'LF' END AS line_end,
       header AS raw_header, cols AS columns,
       cols = ['order_id', 'menu_id', 'quantity', 'sales_date'] AS expected_layout,
       CAST(len(list_filter(lines[2:], lambda x: trim(x) <> '')) AS BIGINT) AS data_lines
FROM headers"""

# Typed raw rows of every file, one per non-empty data line.
EXPORT_ROWS_CTE = f"""{EXPORT_LINES_CTE},
export_nonempty AS (
    SELECT file_name, list_filter(lines, lambda x: trim(x) <> '') AS lines FROM export_lines
),
export_headed AS (
    SELECT file_name, lines[2:] AS data,
           list_transform(string_split(lines[1], ',')[2:], lambda x: lower(replace(trim(x), ' ', '_'))) AS cols
    FROM export_nonempty
),
export_cells AS (
    SELECT file_name, cols, unnest(data) AS line, unnest(generate_series(1, len(data))) AS line_no
    FROM export_headed
),
export_fields AS (
    SELECT file_name, line_no,
           list_transform(['order_id', 'menu_id', 'quantity', 'sales_date'],
                          lambda c: CASE WHEN lower(trim(string_split(line, ',')[list_position(cols, c) + 1]))
                                         IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL
                                    ELSE trim(string_split(line, ',')[list_position(cols, c) + 1]) END) AS v
    FROM export_cells
),
export_rows AS (
    SELECT file_name, CAST(line_no AS BIGINT) AS line_no,
           CASE WHEN regexp_full_match(v[1], '[+-]?\\d+(\\.0*)?')
                THEN TRY_CAST(regexp_extract(v[1], '^([+-]?\\d+)', 1) AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(v[2], '[+-]?\\d+(\\.0*)?')
                THEN TRY_CAST(regexp_extract(v[2], '^([+-]?\\d+)', 1) AS BIGINT) END AS menu_id,
           CASE WHEN regexp_full_match(v[3], '[+-]?\\d+(\\.0*)?')
                THEN TRY_CAST(regexp_extract(v[3], '^([+-]?\\d+)', 1) AS BIGINT) END AS quantity,
           v[4] AS sales_date
    FROM export_fields
)"""
