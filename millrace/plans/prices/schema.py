"""Schemas for ticks, saved models and forecast requests, plus forecasting settings."""

from millrace.operators.forecasting import MODEL_SCHEMA
from millrace.sources.tables import StoredTable

SERIES_KEY = ("series",)
# Default series name for tick files without a series column.
FEED_SERIES = "default"

# Number of priced days at the end of each series that are excluded from training.
HOLDOUT_DAYS = 30
FORECAST_DAYS = 30

# Smoke test prices that a released model must be able to score.
SMOKE_REQUEST = (4, 5, 6)

DAILY_SCHEMA = "series string, day date, priced_ticks bigint, price double, last_received_at timestamp"
RESPONSE_SCHEMA = "request_id bigint, status string, predictions array<array<double>>"
PREDICTION_SCHEMA = "request_id bigint, instance_no int, price double, forecast double, out_of_range boolean"

TICK_FILE_SCHEMA = "series string, epoch_seconds bigint, weighted_price double"

TICKS = StoredTable("ticks", f"{TICK_FILE_SCHEMA}, received_at timestamp")
MODELS = StoredTable("forecast_models", MODEL_SCHEMA)
REQUESTS = StoredTable(
    "forecast_requests",
    "request_id bigint, received_at timestamp, series string, body string",
)
