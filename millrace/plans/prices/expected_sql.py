"""Expected results for the price queries, as DuckDB SQL over the stored tables.

Trained networks have no closed-form solution, so the tests check their error metrics instead.
"""

_DAY = "DATE '1970-01-01' + floor(epoch_seconds / 86400)::INTEGER"
_RANGE = "coalesce(nullif(price_max - price_min, 0), 1)"

DAILY_PRICES = f"""
SELECT series, {_DAY} AS day, count(*) AS tick_count, count(p) AS priced_ticks,
       if(min(p) = max(p), min(p), avg(p)) AS price
FROM (SELECT *, if(isfinite(weighted_price), weighted_price, NULL) AS p FROM ticks)
WHERE series IS NOT NULL AND epoch_seconds IS NOT NULL GROUP BY 1, 2"""

_WITH_DAYS = f"""
WITH days AS (
    SELECT series, day, (row_number() OVER (PARTITION BY series ORDER BY day))::INTEGER AS day_no,
           price,
           if(row_number() OVER (PARTITION BY series ORDER BY day DESC) <= 30, 'test', 'train')
               AS split
    FROM ({DAILY_PRICES}) WHERE priced_ticks > 0
), scalers AS (
    SELECT series, min(price) AS price_min, max(price) AS price_max
    FROM days WHERE split = 'train' GROUP BY series
), scaled_days AS (
    SELECT *, (price - price_min) / {_RANGE} AS scaled FROM days JOIN scalers USING (series)
)"""

_WITH_REQUESTS = """
WITH parsed AS MATERIALIZED (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM forecast_requests
), checked AS MATERIALIZED (
    SELECT *, coalesce(list_bool_and([kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                      FOR kind IN json_type(doc, '$.instances[*]')]),
                       false) AS is_valid
    FROM parsed
), requests AS MATERIALIZED (
    SELECT *, CASE WHEN is_valid THEN (doc ->> '$.instances[*]')::DOUBLE[] END AS prices,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN bias IS NULL THEN 'no_model'
                ELSE 'ok' END AS status
    FROM checked LEFT JOIN forecast_models USING (series)
)"""


def _forecast_sql(price: str) -> str:
    x = f"(({price} - price_min) / {_RANGE})"
    cell = f"1 / (1 + exp(-u.wi * {x} - u.bi)) / (1 + exp(-u.wc * {x} - u.bc))"
    term = f"u.v / (1 + exp(-u.wo * {x} - u.bo)) / (1 + exp(-{cell}))"
    return f"(price_min + {_RANGE} * (bias + list_sum([{term} FOR u IN units])))"


CURRENT_DAILY_PRICES = f"""
SELECT series, {_DAY} AS day, count(*) AS priced_ticks, avg(weighted_price) AS price,
       max(received_at) AS last_received_at
FROM ticks WHERE series IS NOT NULL AND epoch_seconds IS NOT NULL AND isfinite(weighted_price)
GROUP BY 1, 2"""

SERIES_READINESS = f"""{_WITH_DAYS}, gaps AS (
    SELECT series, day,
           coalesce(day - lag(day) OVER (PARTITION BY series ORDER BY day) - 1, 0) AS gap
    FROM days
)
SELECT series, count(day)::INTEGER AS priced_days, min(day) AS first_day, max(day) AS last_day,
       sum(gap)::INTEGER AS missing_days, max(gap)::INTEGER AS longest_gap,
       greatest(priced_days - 31, 0) AS training_pairs, training_pairs > 0 AS trainable
FROM (SELECT DISTINCT series FROM ticks WHERE series IS NOT NULL) LEFT JOIN gaps USING (series)
GROUP BY series"""

HOLDOUT_SPLIT = f"{_WITH_DAYS} SELECT * FROM days"

SCALED_PRICES = f"""{_WITH_DAYS}
SELECT series, day, price_min, price_max, scaled, price AS restored FROM scaled_days"""

TRAINING_PAIRS = f"""{_WITH_DAYS}
SELECT a.series, a.day, b.day AS next_day, a.scaled AS x, b.scaled AS y
FROM scaled_days a JOIN scaled_days b ON a.series = b.series AND a.day_no + 1 = b.day_no
WHERE b.split = 'train'"""

HOLDOUT_FORECASTS = f"""{_WITH_DAYS}
SELECT series, day, price, {_forecast_sql("price")} AS forecast,
       lead(price) OVER (PARTITION BY series ORDER BY day) AS next_price
FROM days JOIN forecast_models USING (series) WHERE split = 'test'"""

BACKTEST_ERRORS = f"""
SELECT series, count(*)::INTEGER AS pairs, avg(abs(forecast - next_price)) AS mae,
       sqrt(avg(pow(forecast - next_price, 2))) AS rmse, avg(abs(price - next_price)) AS naive_mae
FROM ({HOLDOUT_FORECASTS}) WHERE next_price IS NOT NULL GROUP BY series"""

RECURSIVE_FORECASTS = f"""
WITH RECURSIVE steps AS (
    SELECT series, 0 AS horizon, max(day) AS day, arg_max(price, day) AS forecast
    FROM ({DAILY_PRICES}) WHERE priced_ticks > 0 GROUP BY series
    UNION ALL
    SELECT series, horizon + 1, day + 1, {_forecast_sql("forecast")}
    FROM steps JOIN forecast_models USING (series) WHERE horizon < 30
)
SELECT * FROM steps WHERE horizon > 0"""

RESPONSES = f"""{_WITH_REQUESTS}
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN [[{_forecast_sql("price")}] FOR price IN prices] END AS predictions
FROM requests"""

PREDICTIONS = f"""{_WITH_REQUESTS}
SELECT request_id, instance_no, price, {_forecast_sql("price")} AS forecast,
       price < price_min OR price > price_max AS out_of_range
FROM (SELECT *, (generate_subscripts(prices, 1) - 1)::INTEGER AS instance_no,
             unnest(prices) AS price
      FROM requests WHERE status = 'ok')"""

RANGE_DRIFT = f"""{_WITH_REQUESTS}
SELECT series, count(*) AS instances, count(*) FILTER (price < price_min) AS below_range,
       count(*) FILTER (price > price_max) AS above_range,
       (below_range + above_range) / instances AS outside_share
FROM (SELECT *, unnest(prices) AS price FROM requests WHERE status = 'ok') GROUP BY series"""

FEED_DAYS = """
SELECT DATE '1970-01-01' + floor(epoch_seconds / 86400)::INTEGER AS day,
       avg(weighted_price) AS price,
       if(row_number() OVER (ORDER BY day DESC) <= 30, 'test', 'train') AS split
FROM ticks WHERE epoch_seconds IS NOT NULL AND isfinite(weighted_price) GROUP BY day"""
