"""Expected results of the JSON export queries, as DuckDB SQL over the stored tables."""

from string import ascii_lowercase, ascii_uppercase

_WITH_MEMBERS = f"""
WITH parsed AS MATERIALIZED (
    SELECT *, if(json_valid(content), content, NULL)::JSON AS doc FROM envelope_files
), listed AS MATERIALIZED (
    SELECT *, json_extract(doc, '$[*]') AS elements,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
                WHEN len([t FOR t IN json_type(doc, '$[*]') IF t <> 'OBJECT']) > 0
                    THEN 'not_objects' END AS fault
    FROM parsed
), records AS MATERIALIZED (
    SELECT file_id, generate_subscripts(elements, 1)::INTEGER AS record_no,
           unnest(elements) AS record
    FROM listed WHERE fault IS NULL
), members AS MATERIALIZED (
    SELECT file_id, record_no, m.key, m.value ->> '$' AS value,
           translate(m.key, '{ascii_uppercase}', '{ascii_lowercase}') AS name
    FROM records, json_each(record, '$.fields') m
    WHERE json_type(record, '$.fields') = 'OBJECT'
), files AS MATERIALIZED (
    SELECT listed.*, coalesce(keys, 0) AS keys, coalesce(filled_records, 0) AS filled_records,
           coalesce(fault, if(names < keys, 'key_clash', 'ok')) AS status
    FROM listed LEFT JOIN (
        SELECT file_id, count(DISTINCT key) AS keys, count(DISTINCT name) AS names,
               count(DISTINCT record_no) AS filled_records
        FROM members GROUP BY file_id
    ) USING (file_id)
)"""


def _cells_sql(name_column: str) -> str:
    return f"""(
        SELECT file_id, record_no, list({{'name': {name_column}, 'value': value}} ORDER BY {name_column}) AS cells
        FROM members WHERE value IS NOT NULL GROUP BY ALL)"""


FLAT_ROWS = f"""{_WITH_MEMBERS}
SELECT file_id, record_no, coalesce(cells, []) AS cells
FROM records JOIN files USING (file_id) LEFT JOIN {_cells_sql("name")} USING (file_id, record_no)
WHERE status = 'ok'"""

BACKFILLED_CELLS = f"""{_WITH_MEMBERS}, latest AS (
    SELECT * FROM files QUALIFY row_number() OVER (
        PARTITION BY bucket_name, file_name ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT file_id, record_no, name AS column_name, value
FROM members JOIN latest USING (file_id) WHERE status = 'ok' AND value IS NOT NULL"""

LATEST_RECORDS = rf"""{_WITH_MEMBERS}, versions AS (
    SELECT file_id, record_no,
           record ->> 'datasetid' AS datasetid, record ->> 'recordid' AS recordid,
           TRY_CAST(nullif(regexp_extract(record ->> 'record_timestamp',
               '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'), '')
               AS TIMESTAMPTZ) AS record_time
    FROM records
    WHERE json_type(record, '$.datasetid') = 'VARCHAR'
      AND json_type(record, '$.recordid') = 'VARCHAR'
)
SELECT datasetid, recordid, record_time, file_id, coalesce(cells, []) AS cells
FROM versions LEFT JOIN {_cells_sql("key")} USING (file_id, record_no)
QUALIFY row_number() OVER (
    PARTITION BY datasetid, recordid
    ORDER BY record_time DESC NULLS LAST, file_id DESC, record_no DESC) = 1"""

FILE_STATUSES = f"""{_WITH_MEMBERS}
SELECT file_id, status,
       if(status = 'ok', len(elements), NULL)::INTEGER AS records,
       if(status = 'ok', keys, NULL)::INTEGER AS key_count,
       if(status = 'ok', len(elements) - filled_records, NULL)::INTEGER AS empty_records
FROM files"""

KEY_STATISTICS = f"""{_WITH_MEMBERS}
SELECT key AS field_key, count(*) AS records, count(value) AS filled,
       count(DISTINCT file_id) AS files, count(*) OVER (PARTITION BY name) > 1 AS case_clash
FROM members GROUP BY key, name"""

SCHEMA_HISTORY = f"""{_WITH_MEMBERS}, in_order AS (
    SELECT file_id, arrived_at, row_number() OVER arrival AS place,
           sum(len(elements)) OVER arrival - len(elements) AS rows_before
    FROM files WHERE status = 'ok' WINDOW arrival AS (ORDER BY arrived_at, file_id)
), first_seen AS (
    SELECT name, min(place) AS place FROM members JOIN in_order USING (file_id) GROUP BY name
)
SELECT name AS column_name, (dense_rank() OVER (ORDER BY place))::INTEGER AS schema_version,
       file_id AS first_file_id, arrived_at AS first_arrived_at, rows_before::BIGINT AS rows_before
FROM first_seen JOIN in_order USING (place)"""

RECORDS_WITH_ACTIVITY = f"""{_WITH_MEMBERS}
SELECT file_id, record_no, code AS code_naf,
       record ->> '$.fields.operateur' AS operateur, record ->> '$.fields.annee' AS annee,
       record ->> '$.fields.filiere' AS filiere, record ->> '$.fields.conso' AS conso,
       ligne, int_v2_40c
FROM records JOIN naf ON (record ->> '$.fields.code_naf') = code AND code <> ''"""
