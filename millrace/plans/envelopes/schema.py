"""Schemas of the JSON exports and the tables built from them."""

from millrace.functions.json_values import JSON_VALUE
from millrace.sources.tables import StoredTable
from millrace.streaming.arrivals import UPLOAD_SCHEMA

# An export is a JSON array of records. Values under ``fields`` are parsed as strings. The other
# top-level fields keep their JSON type to distinguish numbers from strings; most jobs skip them.
FIELDS_ONLY_TYPE = "struct<fields: map<string, string>>"
FULL_RECORD_TYPE = f"""struct<
    datasetid: {JSON_VALUE}, recordid: {JSON_VALUE}, fields: map<string, string>,
    record_timestamp: {JSON_VALUE}
>"""

# Lineage columns that identify the source file and record of each flat table row.
LINEAGE_SCHEMA = "file_id bigint, record_no int"

LATEST_RECORD_SCHEMA = """
    datasetid string, recordid string, record_time timestamp, file_id bigint, record_no int,
    cells array<struct<name: string, value: string>>"""

EXPORTS = StoredTable("envelope_files", UPLOAD_SCHEMA)
