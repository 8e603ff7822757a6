"""Expected results of the relay queries, as DuckDB SQL over the stored tables."""

from string import ascii_lowercase, ascii_uppercase

from millrace.plans.consumption.expected_sql import ACTIVITY_TITLES
from millrace.plans.relay.schema import READING_MEMBERS

_READING_COLUMNS = ", ".join(
    f"record ->> '{name}' AS {name}" for name in READING_MEMBERS
)


def _with_elements(source: str) -> str:
    return f"""
WITH decoded AS MATERIALIZED (
    SELECT *, regexp_full_match(data,
                  '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?') AS is_base64,
           if(is_base64, try(decode(from_base64(data))), NULL) AS text
    FROM {source}
), parsed AS MATERIALIZED (
    SELECT *, if(json_valid(text), text, NULL)::JSON AS doc,
           CASE WHEN coalesce(data, '') = '' THEN 'no_data' WHEN NOT is_base64 THEN 'bad_base64'
                WHEN text IS NULL THEN 'bad_utf8' WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) <> 'ARRAY' THEN 'not_array' END AS failure
    FROM decoded
), elements AS MATERIALIZED (
    SELECT message_id, publish_time, e.key::INTEGER + 1 AS element_no, e.type, e.value AS element,
           if(e.type = 'VARCHAR', e.value ->> '$', NULL) AS line,
           if(json_valid(line), line, e.value::VARCHAR)::JSON AS content,
           if(json_type(content) = 'OBJECT', content, NULL) AS record
    FROM parsed, json_each(doc) e WHERE failure IS NULL
)"""


_WITH_ALL_DELIVERIES = _with_elements("relay_messages")
_WITH_DISTINCT_MESSAGES = _with_elements("(SELECT DISTINCT * FROM relay_messages)")

RELAYED_READINGS = f"""
WITH lines AS MATERIALIZED (
    SELECT file_id, generate_subscripts(pieces, 1)::INTEGER AS line_no, unnest(pieces) AS line
    FROM (SELECT file_id, string_split(content, chr(10)) AS pieces FROM relay_files)
), parsed AS MATERIALIZED (SELECT *, if(json_valid(line), line, NULL)::JSON AS record FROM lines)
SELECT file_id, line_no, {_READING_COLUMNS} FROM parsed WHERE json_type(record) = 'OBJECT'"""

DELIVERED_READINGS = f"""{_WITH_ALL_DELIVERIES}
SELECT message_id, element_no, {_READING_COLUMNS} FROM elements WHERE record IS NOT NULL"""

DEDUPLICATED_READINGS = f"""{_WITH_DISTINCT_MESSAGES}
SELECT message_id, element_no, publish_time, {_READING_COLUMNS} FROM elements WHERE record IS NOT NULL"""

HOURLY_LOADS = f"""{_WITH_DISTINCT_MESSAGES},
copies AS (SELECT message_id, count(*) AS copies FROM relay_messages GROUP BY 1),
loaded AS (SELECT message_id, count(record) AS loaded FROM elements GROUP BY 1)
SELECT to_timestamp(floor(epoch(publish_time) / 3600) * 3600) AS hour_start,
       sum(copies.copies)::BIGINT AS deliveries, count(*) AS messages,
       deliveries - messages AS redeliveries, count(failure) AS failed_messages,
       coalesce(sum(loaded.loaded), 0)::BIGINT AS records
FROM parsed JOIN copies USING (message_id) LEFT JOIN loaded USING (message_id) GROUP BY 1"""

ACTIVITY_TOTALS = f"""{_WITH_DISTINCT_MESSAGES}, readings AS (
    SELECT record ->> 'code_naf' AS code_naf,
           CASE WHEN json_type(record, '$.conso') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (record ->> 'conso')::DOUBLE END AS amount
    FROM elements WHERE json_type(record, '$.code_naf') = 'VARCHAR'
)
SELECT code_naf, title, count(*) AS records, count(amount) AS amounts, sum(amount) AS total
FROM readings JOIN ({ACTIVITY_TITLES}) ON code_naf = code GROUP BY ALL"""

DECODED_ELEMENTS = f"""{_WITH_ALL_DELIVERIES}
SELECT message_id, element_no,
       CASE type WHEN 'VARCHAR' THEN 'line' WHEN 'OBJECT' THEN 'object' ELSE 'other' END AS kind,
       line, if(line IS NULL, element::VARCHAR, NULL) AS element_json
FROM elements"""

DEAD_LETTERS = rf"""{_WITH_DISTINCT_MESSAGES}
SELECT message_id, 0 AS element_no, failure AS reason, NULL::VARCHAR AS line
FROM parsed WHERE failure IS NOT NULL
UNION ALL
SELECT message_id, element_no, if(line IS NULL, 'bad_element', 'bad_line'), line
FROM elements WHERE record IS NULL AND (line IS NULL OR regexp_matches(line, '[^ \t\r\n]'))"""

DETECTED_COLUMNS = f"""{_WITH_ALL_DELIVERIES}
SELECT translate(m.key, '{ascii_uppercase}', '{ascii_lowercase}') AS column_name,
       CASE WHEN bool_and(m.type = 'NULL') THEN 'string'
            WHEN bool_and(m.type IN ('NULL', 'BOOLEAN')) THEN 'boolean'
            WHEN bool_and(m.type IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(m.type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(*) FILTER (m.type <> 'NULL') AS filled,
       (SELECT count(record) FROM elements) AS table_rows
FROM elements, json_each(record) m GROUP BY 1"""

PUBLISHED_UPLOADS = """
SELECT bucket_name, file_name,
       row_number() OVER (PARTITION BY bucket_name, file_name ORDER BY arrived_at, file_id)::INTEGER
           AS upload_no,
       strlen(content) AS size_bytes, string_split(content, chr(10)) AS lines
FROM relay_files"""
