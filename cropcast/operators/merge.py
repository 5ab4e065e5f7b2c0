"""Latest-delivery merge of weather observations keyed by site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.functions import nan_to_null, parse_date, strip_ws

VALUE_COLUMNS = ("soil", "altitude", "tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain",
                 "received_at")
DAY_COLUMNS = ("site", "obs_date", *VALUE_COLUMNS, "deliveries")


def keyed_deliveries(weather: DataFrame) -> DataFrame:
    """Raw deliveries as (site, day) rows with one delivery each; NaN is null
    and rows whose date does not parse are left out."""
    doubles = ("altitude", "tmax", "tmin", "tmean", "rh", "wind", "radiation", "rain")
    return weather.select(
        strip_ws("entity").alias("site"), parse_date("obs_date").alias("obs_date"), "soil",
        *[nan_to_null(c).alias(c) for c in doubles], "received_at",
        F.lit(1).cast("long").alias("deliveries"),
    ).where(F.col("obs_date").isNotNull())


def reduce_days(rows: DataFrame) -> DataFrame:
    """One row per (site, obs_date): values of the latest delivery (ties by
    the greater rain, then the greater tmax, nulls lowest); deliveries add up.

    The reduction is associative and commutative, so merging batches in any
    order or grouping gives the same table, and it runs as a partial
    aggregate before the shuffle.
    """
    # Remaining value columns only make the choice among full ties repeatable.
    order = F.struct("received_at", "rain", "tmax", "tmin", "tmean", "rh", "wind", "radiation",
                     "altitude", "soil")
    agg = rows.groupBy("site", "obs_date").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), order).alias("_v"),
        F.sum("deliveries").alias("deliveries"))
    return agg.select("site", "obs_date", *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS],
                      "deliveries")


def merge_days(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw deliveries into a current day table."""
    new = keyed_deliveries(batch)
    return reduce_days(new if current is None else current.select(*DAY_COLUMNS).unionByName(new))
