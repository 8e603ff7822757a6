"""Expected results of the flight queries, as DuckDB SQL over the stored tables.

Fitted models have no closed form; the tests compare them with an exact solver instead.
"""

from millrace.plans.flights.schema import FEATURES

_LABEL = "if(isfinite(arr_delay), (arr_delay > 15)::INTEGER, NULL)"
_SPLIT = "if(md5(flight_id::VARCHAR) < 'b333', 'train', 'test')"
_COMPLETE = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in FEATURES.names),
        "isfinite(dep_delay)",
        "isfinite(arr_delay)",
    ]
)

_KNOWN_DELAYS = """(
    SELECT carrier, dep_delay, arr_delay > 15 AS late FROM flights
    WHERE isfinite(dep_delay) AND isfinite(arr_delay))"""

_RATES = """tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * "precision" * recall / nullif("precision" + recall, 0) AS f1"""


def _code_ranks_sql(name: str) -> str:
    return f"""(
        SELECT {name}, row_number() OVER (ORDER BY {name} <> 0, {name}) - 1 AS {name}_rank
        FROM train GROUP BY {name})"""


def _encoded_code_sql(name: str) -> str:
    return f"if((SELECT count(DISTINCT {name}) FROM train) > 20, {name}, {name}_rank)"


def _roc_auc_sql(scores_sql: str, group_column: str) -> str:
    """Build SQL for ROC AUC per group using the rank-sum formula, with average ranks for ties."""
    return f"""
SELECT {group_column}, count(*) FILTER (late) AS positives, count(*) FILTER (NOT late) AS negatives,
       (sum(mean_rank) FILTER (late) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_column} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_column}, score) - 1) / 2 AS mean_rank
      FROM ({scores_sql}))
GROUP BY {group_column}"""


FLIGHTS_FROM_FILES = """
SELECT * REPLACE (nullif(carrier, '') AS carrier,
                  if(isfinite(dep_delay), dep_delay, NULL) AS dep_delay,
                  if(isfinite(arr_delay), arr_delay, NULL) AS arr_delay)
FROM flights"""

LATE_LABELS = f"SELECT * EXCLUDE (arr_delay), {_LABEL} AS label FROM flights"

SPLIT_COUNTS = f"""
SELECT {_SPLIT} AS split, count(*) AS flights, count(*) FILTER ({_COMPLETE}) AS usable,
       count(*) FILTER ({_COMPLETE} AND arr_delay > 15) AS late,
       late / nullif(usable, 0) AS late_share
FROM flights GROUP BY 1"""

CARRIER_INDEX = """
SELECT carrier, count(*) AS flights,
       (row_number() OVER (ORDER BY count(*) DESC, carrier) - 1)::INTEGER AS carrier_index
FROM flights WHERE carrier IS NOT NULL GROUP BY carrier"""

CATEGORY_INDEX = " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, value, n BETWEEN 1 AND 20 AS categorical, n AS distinct_values,
       category_index
FROM (SELECT count(DISTINCT {name}) AS n FROM flights)
LEFT JOIN (SELECT {name}::BIGINT AS value,
                  (row_number() OVER (ORDER BY {name} <> 0, {name}) - 1)::INTEGER AS category_index
           FROM flights WHERE {name} IS NOT NULL GROUP BY {name}) ON n <= 20"""
    for name in FEATURES.codes
)

FEATURE_VECTORS = f"""
WITH used AS (SELECT *, {_SPLIT} AS split, {_LABEL} AS label FROM flights WHERE {_COMPLETE}),
train AS (SELECT * FROM used WHERE split = 'train'),
carriers AS (
    SELECT carrier, row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS carrier_rank
    FROM train GROUP BY carrier
), vectors AS (
    SELECT flight_id, split, label,
           [carrier_rank, {", ".join(map(_encoded_code_sql, FEATURES.codes))},
            coalesce((dep_delay - (SELECT min(dep_delay) FROM train))
                     / (SELECT nullif(max(dep_delay) - min(dep_delay), 0) FROM train), 0.5)
           ] AS slots
    FROM used LEFT JOIN carriers USING (carrier)
    {" ".join(f"LEFT JOIN {_code_ranks_sql(name)} USING ({name})" for name in FEATURES.codes)}
)
SELECT flight_id, split, label, if(list_count(slots) = 6, slots, NULL) AS features FROM vectors"""

BASELINE_METRICS = f"""
WITH counts AS (
    SELECT count(*) FILTER (dep_delay > 15 AND late) AS tp,
           count(*) FILTER (dep_delay > 15 AND NOT late) AS fp,
           count(*) FILTER (dep_delay <= 15 AND NOT late) AS tn,
           count(*) FILTER (dep_delay <= 15 AND late) AS fn
    FROM {_KNOWN_DELAYS}
)
SELECT unnest(['TP', 'FP', 'TN', 'FN', 'Precision', 'Recall', 'F1']) AS metric,
       unnest([tp, fp, tn, fn, "precision", recall, f1]) AS value
FROM (SELECT *, {_RATES} FROM counts)"""

_BOTH_SCORES = f"""
    SELECT 'raw' AS score_kind, dep_delay AS score, late FROM {_KNOWN_DELAYS}
    UNION ALL SELECT 'hard', (dep_delay > 15)::INTEGER, late FROM {_KNOWN_DELAYS}"""

BASELINE_ROC_AUC = f"""
SELECT score_kind, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (VALUES ('raw'), ('hard')) kinds(score_kind)
LEFT JOIN ({_roc_auc_sql(_BOTH_SCORES, "score_kind")}) USING (score_kind)"""

EXACT_ROC_AUC_BY_CARRIER = _roc_auc_sql(
    f"SELECT carrier, dep_delay AS score, late FROM {_KNOWN_DELAYS} WHERE carrier IS NOT NULL",
    "carrier",
)

THRESHOLD_CURVE = f"""
WITH levels AS (
    SELECT dep_delay + 0 AS threshold, count(*) FILTER (late) AS p, count(*) FILTER (NOT late) AS n
    FROM {_KNOWN_DELAYS} GROUP BY 1
), counts AS (
    SELECT threshold, (sum(p) OVER down - p)::BIGINT AS tp, (sum(n) OVER down - n)::BIGINT AS fp,
           (sum(n) OVER up)::BIGINT AS tn, (sum(p) OVER up)::BIGINT AS fn
    FROM levels WINDOW up AS (ORDER BY threshold), down AS (ORDER BY threshold DESC)
)
SELECT *, f1 IS NOT NULL
          AND row_number() OVER (ORDER BY round(f1, 12) DESC NULLS LAST, threshold) = 1 AS best
FROM (SELECT *, {_RATES} FROM counts)"""
