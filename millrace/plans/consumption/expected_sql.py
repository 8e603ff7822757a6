"""Expected results of the consumption queries, as DuckDB SQL over the stored tables."""

from millrace.plans.consumption.schema import CONSUMPTION_COLUMNS, JSON_FIELD_ORDER

_COLUMNS = ", ".join(CONSUMPTION_COLUMNS)
_DECLARED_COLUMNS = str(list(CONSUMPTION_COLUMNS))
_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in CONSUMPTION_COLUMNS
)
_COLUMNS_BY_POSITION = ", ".join(
    f"pieces[{i}] AS {name}" for i, name in enumerate(CONSUMPTION_COLUMNS, 1)
)

_SPLIT_LINES = "(SELECT *, string_split(line, ';') AS pieces FROM conso_lines)"

ACTIVITY_TITLES = (
    "SELECT code, min(int_v2_40c) AS title FROM naf WHERE code <> '' GROUP BY code"
)


def _per_column_sql(aggregations: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {aggregations} FROM (SELECT c.{name} AS value FROM conso c)"
        for name in CONSUMPTION_COLUMNS
    )


def _field_value_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, {name})], '')"


def _extras_sql(known_columns: str) -> str:
    return f"""[{{'name': n, 'value': {_field_value_sql("n")}}} FOR n IN list_sort(list_distinct(names))
                IF n <> '' AND NOT list_contains({known_columns}, n) AND {_field_value_sql("n")} IS NOT NULL]"""


def _field_or_lookup_sql(name: str) -> str:
    return f"if(list_contains(names, '{name}'), {_field_value_sql(repr(name))}, naf.{name}) AS {name}"


_COLUMNS_BY_HEADER = ", ".join(
    f"{_field_value_sql(repr(name))} AS {name}" for name in CONSUMPTION_COLUMNS
)

_WITH_RECORDS = rf"""
WITH parsed AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           [if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)
            FOR f IN regexp_extract_all(line || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)] AS fields
    FROM conso_lines
), headers AS (
    SELECT file_path, fields AS names FROM parsed WHERE is_header
), records AS (
    SELECT file_path, line_no, names, fields, {_COLUMNS_BY_HEADER}
    FROM parsed JOIN headers USING (file_path)
    WHERE NOT is_header AND trim(line, ' ') <> ''
)"""

JOINED_FILES = f"""
SELECT {_EMPTY_AS_NULL}, nullif(ligne, '') AS ligne, code, nullif(int_v2_40c, '') AS int_v2_40c
FROM conso JOIN naf ON code_naf = code AND code <> ''"""

STEP_REPORT = f"""
SELECT 1 AS step_no, 'copy' AS step, count(*) AS rows_read, count(*) AS rows_written,
       'succeeded' AS status
FROM conso
UNION ALL
SELECT 2, 'join', (SELECT count(*) FROM conso) + (SELECT count(*) FROM naf), count(*), 'succeeded'
FROM ({JOINED_FILES})"""

FLATTENED_COPY = f"SELECT {_EMPTY_AS_NULL} FROM conso"

NESTED_COPY = (
    f"SELECT struct_pack({', '.join(JSON_FIELD_ORDER)}) AS fields FROM conso c"
)

KEYED_RECORDS = f"""
SELECT code_naf AS key, struct_pack({_COLUMNS}) AS record
FROM (SELECT {_COLUMNS_BY_POSITION} FROM {_SPLIT_LINES} WHERE len(pieces) >= 8)"""

JOINED_LINES = f"""
WITH listed AS (
    SELECT string_split(concat(ligne, ';', code, ';', int_v2_40c), ';') AS listing FROM naf
)
SELECT {_COLUMNS_BY_POSITION}, listing[1] AS ligne, listing[3] AS int_v2_40c
FROM {_SPLIT_LINES} JOIN listed ON pieces[8] = listing[2]"""

SQL_LOADABLE_LINES = f"""
SELECT {_COLUMNS_BY_POSITION} FROM {_SPLIT_LINES}
WHERE len(pieces) >= 15 AND list_max([length(piece) FOR piece IN pieces[1:15]]) <= 100"""

JOINED_ARRIVALS = f"""
SELECT file_path, line_no, {_COLUMNS_BY_POSITION}, ligne, int_v2_40c
FROM {_SPLIT_LINES} JOIN naf ON pieces[8] = code"""

DATA_LINES = """
SELECT file_path, line FROM conso_lines
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path)"""

IMPORTED_RECORDS = f"""{_WITH_RECORDS}
SELECT {_COLUMNS} FROM records
WHERE coalesce(list_max([length(v) FOR v IN [{_COLUMNS}]]), 0) <= 100"""

DRIFTING_RECORDS = f"""{_WITH_RECORDS}
SELECT file_path, {_COLUMNS}, {_extras_sql(_DECLARED_COLUMNS)} AS extras FROM records"""

JOINED_DRIFTING_RECORDS = f"""{_WITH_RECORDS}
SELECT {_COLUMNS},
       {_field_or_lookup_sql("ligne")}, {_field_or_lookup_sql("code")}, {_field_or_lookup_sql("int_v2_40c")},
       {_extras_sql(_DECLARED_COLUMNS + " || ['ligne', 'code', 'int_v2_40c']")} AS extras
FROM records JOIN naf ON code_naf = naf.code"""

HEADER_DRIFT = f"""{_WITH_RECORDS}, findings AS (
    SELECT file_path,
           list_sort([d FOR d IN {_DECLARED_COLUMNS} IF NOT list_contains(names, d)]) AS missing,
           list_sort([n FOR n IN list_distinct(names)
                      IF n <> '' AND NOT list_contains({_DECLARED_COLUMNS}, n)]) AS undeclared,
           list_sort([n FOR n IN list_distinct(names)
                      IF n <> '' AND len([m FOR m IN names IF m = n]) > 1]) AS repeated,
           [list_position(names, d) FOR d IN {_DECLARED_COLUMNS} IF list_contains(names, d)] AS places
    FROM headers
)
SELECT file_path, missing, undeclared, repeated, places <> list_sort(places) AS reordered,
       len(missing || undeclared || repeated) = 0 AND NOT reordered AS valid
FROM findings"""

COMPLETE_RECORDS = f"""
SELECT file_path, line_no, {_COLUMNS_BY_POSITION} FROM {_SPLIT_LINES}
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path) AND len(pieces) >= 15"""

INVALID_LINES = f"""
SELECT * FROM (
    SELECT file_path, line_no,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN len(s.pieces) < 8 THEN 'no_key'
                WHEN len(s.pieces) < 15 THEN 'short'
                WHEN line LIKE '%"%' THEN 'quoted'
                WHEN len(s.pieces) > 15 THEN 'surplus'
                WHEN list_max([length(p) FOR p IN s.pieces]) > 100 THEN 'too_long' END AS reason,
           len(s.pieces)::INTEGER AS pieces, line
    FROM {_SPLIT_LINES} s
) WHERE reason IS NOT NULL"""

COMBINED_LOADS = f"""{_WITH_RECORDS}
SELECT {_COLUMNS} FROM conso UNION ALL SELECT {_COLUMNS} FROM records"""

JOINED_IGNORING_SPACES = """
SELECT * FROM conso JOIN naf ON replace(code_naf, ' ', '') = nullif(replace(code, ' ', ''), '')"""

MATCH_AUDIT = """
WITH facts AS (SELECT coalesce(code_naf, '') AS code, count(*) AS n FROM conso GROUP BY 1),
     listings AS (SELECT coalesce(code, '') AS code, count(*) AS n FROM naf GROUP BY 1)
SELECT code, coalesce(facts.n, 0) AS conso_rows, coalesce(listings.n, 0) AS naf_rows,
       if(code = '', 0, conso_rows * naf_rows) AS joined_rows,
       CASE WHEN code = '' THEN 'no_key' WHEN naf_rows = 0 THEN 'unknown'
            WHEN conso_rows = 0 THEN 'unused' WHEN naf_rows > 1 THEN 'multiplied'
            ELSE 'matched' END AS status
FROM facts FULL JOIN listings USING (code)"""

JOIN_RECONCILIATION = f"""{_WITH_RECORDS}, by_header AS (
    SELECT file_path, count(*) AS n FROM records JOIN naf ON code_naf = code GROUP BY 1
), by_position AS (
    SELECT file_path, count(*) AS n
    FROM {_SPLIT_LINES} JOIN naf ON pieces[8] = coalesce(code, '') GROUP BY 1
)
SELECT file_path, coalesce(by_header.n, 0) AS header_rows,
       coalesce(by_position.n, 0) AS position_rows, position_rows - header_rows AS difference
FROM headers LEFT JOIN by_header USING (file_path) LEFT JOIN by_position USING (file_path)"""

LABELLED_AMOUNTS = f"""
SELECT code_naf, annee, filiere, title,
       CASE WHEN regexp_full_match(trim(c.conso, ' '), '-?[0-9]{{1,15}}([.,][0-9]{{1,6}})?')
            THEN replace(c.conso, ',', '.')::DECIMAL(38, 6) END AS amount
FROM conso c JOIN ({ACTIVITY_TITLES}) ON code_naf = code"""

TOTALS_BY_ACTIVITY = f"""
SELECT code_naf, annee, filiere, title,
       count(*) AS records, count(amount) AS amounts, sum(amount) AS total
FROM ({LABELLED_AMOUNTS}) GROUP BY ALL"""

EXACT_COLUMN_PROFILE = _per_column_sql("""
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value = '') AS empty_values,
    max(length(value))::INTEGER AS max_length, count(*) FILTER (length(value) > 100) AS over_100,
    count(DISTINCT value) AS distinct_values""")

COLUMN_TYPES = _per_column_sql(
    r"""
    count(*) FILTER (value <> '') AS filled,
    count(*) FILTER (regexp_full_match(value, '-?[0-9]{1,18}')) AS integers,
    count(*) FILTER (regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS decimals,
    CASE WHEN filled = 0 THEN 'string' WHEN integers = filled THEN 'bigint'
         WHEN integers + decimals = filled THEN 'double' ELSE 'string' END AS inferred_type"""
)

MERGED_DYNAMIC_RECORDS = f"""{_WITH_RECORDS}, members AS (
    SELECT file_path, line_no, names[place] AS name, arg_max(fields[place], place) AS value
    FROM (SELECT *, unnest(range(1, least(len(names), len(fields)) + 1)) AS place FROM records)
    WHERE name NOT IN ('', 'ligne', 'int_v2_40c') GROUP BY ALL
), open_records AS (
    SELECT file_path, line_no, list({{'name': name, 'value': value}}) AS own,
           max(value) FILTER (name = 'code_naf') AS code
    FROM members GROUP BY ALL
)
SELECT file_path, line_no, list_sort(
    own || [{{'name': 'ligne', 'value': ligne}}, {{'name': 'int_v2_40c', 'value': int_v2_40c}}]
) AS members
FROM open_records JOIN naf USING (code)"""
