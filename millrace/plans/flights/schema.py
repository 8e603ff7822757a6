"""Flight table definition, and settings and output schemas for the late-arrival classifier."""

from millrace.operators.classification import Candidate, param_grid
from millrace.operators.features import FeatureColumns
from millrace.sources.tables import StoredTable

FLIGHTS = StoredTable(
    "flights",
    """flight_id bigint, day_of_month int, day_of_week int, carrier string,
    origin_airport_id bigint, dest_airport_id bigint, dep_delay double, arr_delay double""",
)

# Maps raw export headers to flight column names. Raw exports have no ID column.
EXPORT_COLUMNS = {
    "DayofMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "Carrier": "carrier",
    "OriginAirportID": "origin_airport_id",
    "DestAirportID": "dest_airport_id",
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
}

FEATURES = FeatureColumns(
    labels=("carrier",),
    codes=("day_of_month", "day_of_week", "origin_airport_id", "dest_airport_id"),
    measures=("dep_delay",),
)

# A flight is late if its delay exceeds this many minutes.
LATE_MINUTES = 15
TRAIN_FRACTION = 0.7
PREVIEW_ROWS = 100

BASE_MODEL = Candidate(reg_param=0.3, max_iter=10, threshold=0.5)
TUNING_GRID = param_grid(
    reg_params=(0.3, 0.1), max_iters=(10, 5), thresholds=(0.4, 0.3)
)
TUNING_FOLDS = 2
TREE_DEPTH = 5

TEST_SCORES_SCHEMA = "flight_id bigint, true_label int, margin double, probability double, prediction int"
LIVE_SCORES_SCHEMA = (
    "flight_id bigint, status string, probability double, prediction int"
)

SETTINGS_SCHEMA = "reg_param double, max_iter int, threshold double"
TUNED_SCORES_SCHEMA = f"flight_id bigint, true_label int, probability double, prediction int, {SETTINGS_SCHEMA}"
COMPARISON_SCHEMA = f"""model string, {SETTINGS_SCHEMA}, test_rows bigint, late_rows bigint,
    tp bigint, fp bigint, tn bigint, fn bigint,
    precision double, recall double, f1 double, auc double"""
