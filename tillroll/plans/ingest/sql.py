"""DuckDB reference queries for the ingestion jobs, run against a packed drop folder."""

from tillroll.functions.sql import format_columns, parse_as
from tillroll.schema import SALE_COLUMNS, SALE_RECORD

_NAMES = f"[{', '.join(map(repr, SALE_COLUMNS))}]"
_QUOTED = '"(?:[^"]|"")*"?'
_FIELD = rf"(?:{_QUOTED})?[^,\n]*"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*)(\n|$)"
_PARTS = '(?s)^"((?:[^"]|"")*)"?(.*)$'

CSV_RECORDS_CTE = rf"""
files AS (FROM csv_files WHERE ends_with(file_name, '.csv')),
lines AS (
    SELECT file_name, unnest(bodies) AS body, unnest(endings) AS ending,
           generate_subscripts(bodies, 1) AS line
    FROM (
        SELECT file_name, regexp_replace(file_text, '^\x{{FEFF}}', '') AS plain,
               regexp_extract_all(plain, '{_RECORD}', 1) AS bodies,
               regexp_extract_all(plain, '{_RECORD}', 2) AS endings
        FROM files)),
parsed AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line) AS number,
           [CASE WHEN starts_with(field, '"')
                 THEN replace(regexp_extract(field, '{_PARTS}', 1), '""', '"')
                      || regexp_extract(field, '{_PARTS}', 2)
                 ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(',' || record, ',((?:{_QUOTED})?[^,]*)', 1)] AS fields
    FROM (SELECT *, if(ending = '', body, regexp_replace(body, '\r$', '')) AS record FROM lines)
    WHERE record <> ''),
headers AS (
    SELECT file_name, coalesce(fields, []) AS header
    FROM files LEFT JOIN (FROM parsed WHERE number = 1) USING (file_name)),
records AS (FROM parsed WHERE number > 1)
"""

_VALIDATION_CTE = f"""
{CSV_RECORDS_CTE},
findings AS (
    SELECT file_name, len(header)::INT AS header_count,
           len([n FOR n IN {_NAMES} IF NOT list_contains(header, n)])::INT AS missing_count,
           len([h FOR h IN header IF list_contains({_NAMES}, h) IS NOT TRUE])::INT AS unknown_count,
           len([n FOR n IN {_NAMES} IF len([h FOR h IN header IF h = n]) > 1])::INT
               AS repeated_count,
           header IS NOT DISTINCT FROM {_NAMES} AS as_expected,
           count(fields) AS record_count,
           count(*) FILTER (len(fields) <> len(header)) AS malformed_count
    FROM headers LEFT JOIN records USING (file_name)
    GROUP BY file_name, header),
accepted AS (FROM findings WHERE unknown_count + repeated_count + malformed_count = 0)
"""

HEADER_VALIDATION = f"WITH {_VALIDATION_CTE} SELECT * FROM findings"

TEXT_ROWS = f"""
WITH {_VALIDATION_CTE}
SELECT file_name, {format_columns(SALE_COLUMNS, "fields[list_position(header, '{}')] AS {}")}
FROM records JOIN headers USING (file_name) JOIN accepted USING (file_name)
"""

_COLUMNS_BY_POSITION = ", ".join(
    (
        f"{parse_as(f'fields[{index}]', column.type)} AS {column.name}"
        if column.is_number
        else f"nullif(fields[{index}], '') AS {column.name}"
    )
    for index, column in enumerate(SALE_RECORD, start=1)
)

TYPED_ROWS = (
    f"WITH {CSV_RECORDS_CTE} SELECT file_name, {_COLUMNS_BY_POSITION} FROM records"
)

LOAD_LEDGER = f"""
WITH {_VALIDATION_CTE},
originals AS (
    SELECT file_name, true AS is_original FROM files
    QUALIFY row_number() OVER (PARTITION BY file_text ORDER BY arrived_at, file_name) = 1)
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN is_original IS NULL THEN 'duplicate'
            WHEN record_count IS NULL THEN 'refused'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', record_count, 0) AS stored_rows
FROM csv_files LEFT JOIN originals USING (file_name) LEFT JOIN accepted USING (file_name)
"""
