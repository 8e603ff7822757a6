"""Schemas of the consumption exports and the activity lookup table. All values are strings."""

from millrace.operators.columns import text_schema
from millrace.sources.tables import StoredTable

# The columns of a consumption export, in file order.
CONSUMPTION_COLUMNS = (
    "operateur",
    "annee",
    "filiere",
    "code_categorie_consommation",
    "libelle_categorie_consommation",
    "code_grand_secteur",
    "libelle_grand_secteur",
    "code_naf",
    "libelle_secteur_naf2",
    "conso",
    "pdl",
    "indqual",
    "nombre_mailles_secretisees",
    "code_region",
    "libelle_region",
)

# The same columns, in the order they appear under ``fields`` in the JSON copy.
JSON_FIELD_ORDER = (
    "code_region",
    "libelle_categorie_consommation",
    "annee",
    "libelle_region",
    "conso",
    "libelle_grand_secteur",
    "pdl",
    "operateur",
    "code_grand_secteur",
    "indqual",
    "nombre_mailles_secretisees",
    "filiere",
    "code_categorie_consommation",
    "libelle_secteur_naf2",
    "code_naf",
)

# The columns of the activity lookup table, in file order: line number, code, short title.
ACTIVITY_COLUMNS = ("ligne", "code", "int_v2_40c")

# Lookup columns added to a consumption record by joins that keep only one join key column.
LABEL_COLUMNS = ("ligne", "int_v2_40c")

# Minimum field counts for a raw line to contain a complete record or its activity code.
RECORD_FIELD_COUNT = len(CONSUMPTION_COLUMNS)
MIN_FIELDS_FOR_KEY = CONSUMPTION_COLUMNS.index("code_naf") + 1

# The width of the relational table's columns, in code points.
TEXT_WIDTH = 100

CONSUMPTION = StoredTable("conso", text_schema(CONSUMPTION_COLUMNS))
CONSUMPTION_LINES = StoredTable(
    "conso_lines", "file_path string, line_no bigint, line string"
)
ACTIVITIES = StoredTable("naf", text_schema(ACTIVITY_COLUMNS))
