"""Expected results for the planet queries, as DuckDB SQL over the stored tables."""

_FINITE_NUMBERS = """if(isfinite(distance), distance, NULL) AS distance,
    if(isfinite(stellar_magnitude), stellar_magnitude, NULL) AS stellar_magnitude"""

_INITIAL_ROWS = f"SELECT name, {_FINITE_NUMBERS}, planet_type FROM planets"


def _text(array: str) -> str:
    return f"(doc ->> format('$.{array}[{{}}]', position_no))"


def _number(array: str) -> str:
    json_type = f"json_type(doc, format('$.{array}[{{}}]', position_no))"
    return rf"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR regexp_full_match({_text(array)}, '-?[0-9]+(\.[0-9]+)?')
                     THEN {_text(array)}::DOUBLE END"""


def _quote_sql(column: str) -> str:
    escaped = rf"replace(replace({column}, '\', '\\'), '''', '\''')"
    return rf"'''' || replace(replace({escaped}, chr(10), '\n'), chr(13), '\r') || ''''"


_WITH_POSTS = f"""
WITH parsed AS MATERIALIZED (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc,
           ['$.name', '$.distance', '$.stellar_magnitude', '$.planet_type'] AS paths
    FROM planet_requests WHERE http_method = 'POST'
), measured AS MATERIALIZED (
    SELECT *, [json_array_length(doc, p)::INTEGER
               FOR p IN paths IF json_type(doc, p) = 'ARRAY'] AS sizes
    FROM parsed
), posts AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN len(sizes) < 4 THEN 'missing_array'
                   WHEN list_min(sizes) < sizes[1] THEN 'short_array' ELSE 'ok' END AS status
    FROM measured
), posted AS MATERIALIZED (
    SELECT request_id, received_at, position_no, {_text("name")} AS name,
           {_number("distance")} AS distance, {_number("stellar_magnitude")} AS stellar_magnitude,
           {_text("planet_type")} AS planet_type,
           {_text("distance")} AS distance_text, {_text("stellar_magnitude")} AS magnitude_text
    FROM (SELECT *, unnest(range(sizes[1]))::INTEGER AS position_no FROM posts WHERE status = 'ok')
)"""

IMPORTED_PLANETS = f"""
SELECT nullif(name, '') AS name, {_FINITE_NUMBERS}, nullif(planet_type, '') AS planet_type
FROM planets"""

POSTED_PLANETS = f"""{_WITH_POSTS}
SELECT request_id, position_no, name, distance, stellar_magnitude, planet_type FROM posted"""

PLANETS_AFTER_POSTS = f"""{_WITH_POSTS}
{_INITIAL_ROWS} UNION ALL SELECT name, distance, stellar_magnitude, planet_type FROM posted"""

PLANETS_AS_TEXT = f"""
SELECT format('({{}}, {{}}, {{}}, {{}})',
              coalesce({_quote_sql("name")}, 'None'), coalesce(distance::VARCHAR, 'None'),
              coalesce(stellar_magnitude::VARCHAR, 'None'),
              coalesce({_quote_sql("planet_type")}, 'None'))
       AS line
FROM ({_INITIAL_ROWS})"""

PLANETS_MERGED_BY_NAME = f"""{_WITH_POSTS}, winners AS (
    SELECT name, distance, stellar_magnitude, planet_type, request_id
    FROM posted WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY received_at DESC, request_id DESC, position_no DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM ({_INITIAL_ROWS}) ANTI JOIN winners USING (name)"""

POST_STATUSES = f"""{_WITH_POSTS}, lost AS (
    SELECT request_id, count(distance_text) - count(distance)
                       + count(magnitude_text) - count(stellar_magnitude) AS numbers
    FROM posted GROUP BY request_id
)
SELECT request_id, status, if(status = 'ok', sizes[1], NULL) AS planet_count,
       (list_sum(sizes) - 4 * planet_count)::INTEGER AS surplus_values,
       if(status = 'ok', coalesce(numbers, 0), NULL)::INTEGER AS bad_numbers
FROM posts LEFT JOIN lost USING (request_id)"""

REQUEST_OUTCOMES = f"""{_WITH_POSTS}
SELECT request_id,
       CASE WHEN status = 'ok' THEN 'stored' WHEN status IS NOT NULL THEN 'rejected'
            WHEN r.http_method = 'GET' THEN 'read' ELSE 'ignored' END AS outcome,
       if(status = 'ok', sizes[1], 0)::BIGINT AS rows_inserted,
       ((SELECT count(*) FROM planets)
        + sum(rows_inserted) OVER (ORDER BY r.received_at, request_id))::BIGINT AS table_rows
FROM planet_requests r LEFT JOIN posts USING (request_id)"""
