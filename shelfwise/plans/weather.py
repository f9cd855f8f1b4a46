"""Weather backfill jobs over the observed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import conform, weather
from shelfwise.sources.raw import RawTables

START, END, SEED = "2023-01-01", "2025-01-01", "42"


def seasonal_backfill(spark: SparkSession, source_dir: str, start: str = START, end: str = END,
                      seed: str = SEED) -> DataFrame:
    """For each city and target day, the observed day of the same season that fills it."""
    return weather.seasonal_backfill(RawTables(spark, source_dir).weather_history, start, end, seed)


def restamp_hours(spark: SparkSession, source_dir: str, start: str = START, end: str = END,
                  seed: str = SEED) -> DataFrame:
    """The hours of the source day moved to the target day, epochs in the city time zone."""
    history = RawTables(spark, source_dir).weather_history
    return weather.restamp_hours(weather.seasonal_backfill(history, start, end, seed), history)


def backfill_forecast_documents(spark: SparkSession, source_dir: str, start: str = START, end: str = END,
                                seed: str = SEED) -> DataFrame:
    """Backfilled days shaped as forecast responses for the target days."""
    history = RawTables(spark, source_dir).weather_history
    return weather.backfill_forecast_documents(weather.seasonal_backfill(history, start, end, seed), history, seed)


def backfilled_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backfilled documents conformed like landed forecasts: one weather row per city and day."""
    return conform.forecast(backfill_forecast_documents(spark, source_dir))


# Reference SQL (DuckDB, delivered tables as views) stating what each job returns.
_HISTORY = """
WITH h AS (SELECT DISTINCT json_extract_string(location, '$.name') AS city,
                  try_strptime(date, '%Y-%m-%d')::DATE AS d FROM weather_history),
src AS (SELECT city, dayofyear(d) - 1 AS s, min(d) AS source_date FROM h GROUP BY ALL),
t AS (SELECT city, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS t
      FROM (SELECT DISTINCT city FROM h)),
b AS (SELECT city, t, least(364, greatest(0, dayofyear(t) - 1
              + (('0x' || substr(md5('42' || city || strftime(t, '%Y-%m-%d')), 1, 8))::BIGINT % 11) - 5)) AS s
      FROM t),
backfill AS (SELECT b.city AS city_name, b.t AS target_date, src.source_date
             FROM b LEFT JOIN src ON src.city = b.city AND src.s = b.s)"""
SEASONAL_BACKFILL_SQL = _HISTORY + " SELECT * FROM backfill"

RESTAMP_HOURS_SQL = _HISTORY + """,
hist AS (SELECT DISTINCT json_extract_string(location, '$.name') AS city,
                json_extract_string(location, '$.tz_id') AS tz,
                try_strptime(date, '%Y-%m-%d')::DATE AS d, hour FROM weather_history),
hrs AS (SELECT b.city_name, b.target_date, h.tz,
               unnest(from_json(h.hour, '[{"time":"VARCHAR"}]')).time AS time
        FROM backfill b JOIN hist h ON h.city = b.city_name AND h.d = b.source_date),
loc AS (SELECT *, (strftime(target_date, '%Y-%m-%d') || substr(time, 11, 6) || ':00')::TIMESTAMP AS lt,
               timezone(tz, (strftime(target_date, '%Y-%m-%d') || substr(time, 11, 6) || ':00')::TIMESTAMP)
                 AS inst
        FROM hrs)
SELECT city_name, target_date, strftime(target_date, '%Y-%m-%d') || substr(time, 11, 6) AS time,
       (CASE WHEN timezone(tz, inst - INTERVAL 1 HOUR) = lt THEN epoch(inst) - 3600
             ELSE epoch(inst) END)::BIGINT AS time_epoch
FROM loc"""

SQL_CHECKED = ["seasonal_backfill", "restamp_hours"]
