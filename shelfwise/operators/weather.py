"""Seasonal weather backfill: fill a target period from one observed year.

For every city and target day a nearby day of the same season is chosen from
the city's observed history by a seeded hash, its hours are restamped to the
target day, and the result is shaped as a forecast document.  The target days
are generated per city with ``explode(sequence(...))`` and matched to the
history with an equi-join on (city, day of year), so the work grows with cities
× days and never needs a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import md5_u32, parse_day
from shelfwise.sources import documents as docs


def _doy0(d: Column) -> Column:
    """Day of year counted from 0."""
    return F.dayofyear(d) - 1


def history_days(history: DataFrame) -> DataFrame:
    """One row per distinct (city, observed day) with its parsed documents."""
    loc = docs.parse("location", docs.LOCATION)
    return (history.dropDuplicates(["location", "date"])
            .select(loc.alias("loc"), parse_day("date").alias("date"), "date_epoch",
                    docs.parse("day", docs.HISTORY_DAY).alias("day"),
                    docs.parse("astro", docs.ASTRO).alias("astro"),
                    docs.parse("hour", docs.HOURS).alias("hour"))
            .withColumn("city_name", F.col("loc.name")))


def seasonal_backfill(history: DataFrame, start: str, end: str, seed: str = "42",
                      jitter: int = 5) -> DataFrame:
    """For each city and day t in [start, end): the history day used to fill it.

    j = (h mod (2·jitter+1)) − jitter, h the first 8 hex digits of
    MD5(seed || city || t) as an unsigned integer; the source is the city's day
    whose 0-based day of year is doy(t) + j clamped to 0..364 (null if absent).
    """
    days = history_days(history)
    cities = days.select("city_name").distinct()
    targets = cities.select(
        "city_name",
        F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
        .alias("target_date"))
    h = md5_u32(F.concat(F.lit(seed), F.col("city_name"), F.date_format("target_date", "yyyy-MM-dd")))
    shift = F.pmod(h, F.lit(2 * jitter + 1)) - jitter
    wanted = targets.withColumn("s", F.least(F.lit(364), F.greatest(F.lit(0), _doy0(F.col("target_date")) + shift)))
    source = days.groupBy("city_name", _doy0(F.col("date")).alias("s")).agg(F.min("date").alias("source_date"))
    return wanted.join(source, ["city_name", "s"], "left").select("city_name", "target_date", "source_date")


def restamp_hours(backfill: DataFrame, history: DataFrame) -> DataFrame:
    """The source day's hours moved to the target day, with epochs in the city's zone.

    A local time in a daylight-saving gap moves forward by the gap; a repeated
    local time takes the earlier instant.
    """
    days = history_days(history).select("city_name", F.col("date").alias("source_date"),
                                        F.col("loc.tz_id").alias("tz"), "hour")
    hours = backfill.join(days, ["city_name", "source_date"]).select(
        "city_name", "target_date", "tz", F.explode("hour").alias("h"))
    hh = F.substring(F.col("h.time"), 12, 2).cast("int")
    mm = F.substring(F.col("h.time"), 15, 2).cast("int")
    local = F.make_timestamp(F.year("target_date"), F.month("target_date"), F.dayofmonth("target_date"),
                             hh, mm, F.lit(0).cast("decimal(8,6)"), F.col("tz"))
    return hours.select(
        "city_name", "target_date",
        F.concat(F.date_format("target_date", "yyyy-MM-dd"), F.substring(F.col("h.time"), 11, 6)).alias("time"),
        F.unix_seconds(local).alias("time_epoch"),
    )


def backfill_forecast_documents(backfill: DataFrame, history: DataFrame, seed: str = "42") -> DataFrame:
    """Backfilled days shaped as forecast documents stamped with the target day.

    One hour between 08:00 and 14:00 (seeded hash of city and target day) becomes
    the current weather: its time fields are renamed ``last_updated`` and
    ``last_updated_epoch`` and the other ten are dropped.  Its rain and snow fields
    become the day's daily flags, ``astro`` gets is_moon_up 0 and is_sun_up 1, and
    the hours are restamped to the target day.  Returns location, current and
    forecast as JSON text plus load_date = the target day, the shape of a landed
    forecast response.
    """
    days = history_days(history).select("city_name", F.col("date").alias("source_date"), "loc", "date_epoch",
                                        "day", "astro", "hour")
    base = backfill.where(F.col("source_date").isNotNull()).join(days, ["city_name", "source_date"])
    pick = 8 + F.pmod(md5_u32(F.concat(F.lit(seed), F.col("city_name"),
                                        F.date_format("target_date", "yyyy-MM-dd"))), F.lit(7))
    chosen = F.get(F.col("hour"), pick.cast("int"))
    moved = F.get(F.col("times"), pick.cast("int"))
    current = F.struct(moved.time_epoch.alias("last_updated_epoch"), moved.time.alias("last_updated"))
    day = (F.col("day")
           .withField("daily_will_it_rain", chosen.will_it_rain)
           .withField("daily_chance_of_rain", chosen.chance_of_rain)
           .withField("daily_will_it_snow", chosen.will_it_snow)
           .withField("daily_chance_of_snow", chosen.chance_of_snow))
    astro = F.col("astro").withField("is_moon_up", F.lit(0).cast("bigint")).withField(
        "is_sun_up", F.lit(1).cast("bigint"))
    restamped = restamp_hours(backfill, history).groupBy("city_name", "target_date").agg(
        F.sort_array(F.collect_list(F.struct("time", "time_epoch"))).alias("times"))
    hours = F.transform(F.col("hour"), lambda hr, i: hr.withField("time", F.get(F.col("times"), i).time)
                        .withField("time_epoch", F.get(F.col("times"), i).time_epoch))
    target_epoch = F.unix_date("target_date").cast("bigint") * 86_400  # midnight UTC, whatever the session's time zone
    forecast_day = F.struct(
        F.date_format("target_date", "yyyy-MM-dd").alias("date"), target_epoch.alias("date_epoch"),
        day.alias("day"), astro.alias("astro"), hours.alias("hour"))
    return base.join(restamped, ["city_name", "target_date"], "left").select(
        F.to_json("loc").alias("location"),
        F.to_json(current).alias("current"),
        F.to_json(F.struct(F.array(forecast_day).alias("forecastday"))).alias("forecast"),
        F.col("target_date").alias("load_date"),
    )
