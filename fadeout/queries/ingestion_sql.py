"""DuckDB reference SQL for :mod:`fadeout.queries.ingestion`."""

from fadeout.queries.shared_sql import IS_JSON_OBJECT, LANDED_CTES, LOG_COLUMNS
from fadeout.schema import EVENT_SCHEMA

JSON_EVENTS = f"WITH {LANDED_CTES} SELECT * FROM landed"

_NUMBER_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
_FIELD_POSITIONS = [
    (pos, field.name, field.dataType.simpleString())
    for pos, field in enumerate(EVENT_SCHEMA, 1)
]
_NUMBERS_VALID = " AND ".join(
    f"""(fields[{pos}] IS NULL OR regexp_full_match(fields[{pos}], '{_NUMBER_PATTERNS[dtype]}')
        AND coalesce(isfinite(TRY_CAST(fields[{pos}] AS {dtype})), false))"""
    for pos, _, dtype in _FIELD_POSITIONS
    if dtype in _NUMBER_PATTERNS
)
_DELIMITED_CTES = f"""
csv_split AS (
    SELECT regexp_extract_all(body || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1) AS raw
    FROM (SELECT *, if(file_name LIKE '%.tsv', chr(9), ',') AS sep FROM csv_lines)
    WHERE sep <> ',' OR line_no <> 1),
csv_unquoted AS (
    SELECT [nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '') FOR text IN raw]
        AS fields
    FROM csv_split),
csv_parsed AS (
    SELECT len(fields) = {len(_FIELD_POSITIONS)} AS is_complete, {_NUMBERS_VALID} AS numbers_fit,
        {", ".join(f"TRY_CAST(fields[{pos}] AS {dtype}) AS {name}" for pos, name, dtype in _FIELD_POSITIONS)}
    FROM csv_unquoted)"""

DELIMITED_EVENTS = f"""
WITH {_DELIMITED_CTES}
SELECT {LOG_COLUMNS} FROM csv_parsed
WHERE is_complete AND numbers_fit AND ts IS NOT NULL AND page IS NOT NULL"""

MERGED_LOG = f"""
WITH {LANDED_CTES}
SELECT *, false AS is_new FROM listen_log
UNION ALL SELECT *, true FROM (FROM landed EXCEPT FROM listen_log)"""

JSON_FIELDS = f"""
WITH objects AS (SELECT line_id, if({IS_JSON_OBJECT}, body, '{{}}') AS object FROM json_lines),
entries AS (
    SELECT entry.key AS field,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT')
                THEN if(TRY_CAST(entry.value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
            WHEN entry.type = 'OBJECT' THEN 'struct'
            WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM objects, json_each(object) AS entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1)
SELECT field,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type,
    count(*) AS n_present, count(kind) AS n_non_null
FROM entries GROUP BY field"""

LANDING_REPORT = f"""
WITH {LANDED_CTES},
delays AS (
    SELECT *, if(is_accepted, epoch_us(received_at) // 1000 - ts, NULL) AS delay FROM json_judged)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_accepted) AS n_accepted,
    count(*) FILTER (NOT is_object) AS n_malformed, n_lines - n_accepted - n_malformed AS n_invalid,
    count(*) FILTER (delay > 3600000) AS n_late, max(delay) AS max_delay_ms
FROM delays GROUP BY file_name"""

REJECTION_REASONS = f"""
WITH {LANDED_CTES}
SELECT CASE WHEN NOT is_object THEN 'malformed' WHEN NOT numbers_fit THEN 'bad_number'
        WHEN ts IS NULL THEN 'missing_ts' WHEN page IS NULL THEN 'missing_page'
        ELSE 'accepted' END AS outcome,
    count(*) AS n_lines
FROM json_judged GROUP BY outcome"""
