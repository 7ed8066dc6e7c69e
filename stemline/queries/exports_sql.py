"""DuckDB SQL for the workbook and export line queries."""

WITH_LINES = r"""
WITH RECURSIVE
typed AS (
    SELECT 'code' AS source, 0 AS source_rank, * FROM code_export
    UNION ALL BY NAME SELECT 'ct_code' AS source, 1 AS source_rank, * FROM ct_code_export
    UNION ALL BY NAME SELECT 'study' AS source, 2 AS source_rank, * FROM study_export
),
cleaned AS (
    SELECT source, source_rank, row_no,
           nullif(COLUMNS(* EXCLUDE (source, source_rank, row_no)), '')
    FROM typed
),
keyed AS (
    SELECT *,
           CASE
               WHEN source != 'study' THEN software_pn || coalesce('-' || version, '')
               WHEN regexp_full_match(pref, '[0-9]{1,9}')
                    AND regexp_full_match(number, '[0-9]{1,9}')
                   THEN (try_cast(pref AS BIGINT) * 1000000 + try_cast(number AS BIGINT))::VARCHAR
           END AS reference,
           coalesce(contains(target, 'SD CT'), false) AS selected,
           CASE
               WHEN regexp_full_match(creation_date, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND abs(try_cast(creation_date AS DOUBLE)) < 90000000
                   THEN try_cast(creation_date AS DOUBLE)
               ELSE 0
           END AS serial
    FROM cleaned
),
lines AS (
    SELECT *,
           trunc(serial)::BIGINT AS serial_day,
           (serial_day - 25569) * 86400 AS commit_unix,
           CASE WHEN serial_day BETWEEN 25569 AND 73050
               THEN DATE '1899-12-30' + serial_day::INTEGER
           END AS created_on
    FROM keyed
)"""

VERSION_KEYS = f"""{WITH_LINES}
SELECT source, row_no, reference,
       CASE
           WHEN source != 'study' AND software_pn IS NULL THEN 'missing'
           WHEN source = 'study' AND (pref IS NULL OR number IS NULL) THEN 'missing'
           WHEN reference IS NULL THEN 'not_numeric'
           WHEN try_cast(number AS BIGINT) >= 1000000 THEN 'overlap'
       END AS problem,
       selected
FROM lines
"""

VERSION_DATES = f"""{WITH_LINES}
SELECT source, row_no, serial_day, commit_unix, created_on FROM lines
"""

EXPORT_COLUMN_PROFILE = rf"""{WITH_LINES}
SELECT source, column_name,
       count(*) AS n_rows,
       count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
       count(*) FILTER (regexp_matches(value, '[\r\n]')) AS n_multiline,
       max(length(value))::INTEGER AS max_length
FROM cleaned
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source, source_rank, row_no))))
WHERE CASE source
    WHEN 'study' THEN column_name NOT IN ('software_pn', 'version')
    ELSE column_name NOT IN ('pref', 'number')
END
GROUP BY source, column_name
"""

WORKBOOK_SCHEMA_CHECK = """
WITH workbooks AS (
    SELECT delivery_id, unnest(['code', 'ct_code', 'study']) AS source
    FROM (SELECT DISTINCT delivery_id FROM sheet_rows)
),
sheets AS (
    SELECT delivery_id, source,
           count(*) FILTER (line_no > 5) AS n_lines,
           any_value([c FOR c IN cells[1:18] IF c != '']) FILTER (line_no = 5) AS names
    FROM sheet_rows WHERE sheet_no = 0 GROUP BY ALL
),
checked AS (
    SELECT *,
           if(source = 'study', ['Préf', 'Number'], ['Software P/N', 'Version']) AS key_names,
           key_names || ['Target', 'Based On', 'Creation Date', 'Author', 'Comments'] AS required,
           len([n FOR n IN required IF NOT list_contains(coalesce(names, []), n)]) AS n_missing,
           [n FOR n IN names IF NOT list_contains(key_names, n)] AS value_names,
           CASE
               WHEN n_lines IS NULL THEN 'missing'
               WHEN names IS NULL THEN 'no_header'
               WHEN n_missing > 0 THEN 'missing_column'
               WHEN list_unique(names) < len(names) THEN 'duplicate_column'
           END AS fault
    FROM workbooks LEFT JOIN sheets USING (delivery_id, source)
)
SELECT w.delivery_id, w.source,
       coalesce(w.fault, if(w.value_names != code.value_names, 'mismatch', 'ok')) AS status,
       w.n_missing::INTEGER AS n_missing,
       coalesce(w.n_lines, 0) AS n_lines
FROM checked w
LEFT JOIN checked code
    ON code.delivery_id = w.delivery_id AND code.source = 'code' AND code.fault IS NULL
"""
