"""Forecast a week of chats per account and hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from chatyard.functions.hours import DESK_HOURS
from chatyard.functions.times import HOUR_SECONDS
from chatyard.models.common import ModelRun
from chatyard.operators.chats import START_COLUMN, get_dated_chats
from chatyard.staging import materialize

_METRIC = "mean absolute error of the hourly forecast over all accounts"
_WEEK_HOURS = 7 * 24
_BASELINE_HOURS = 4 * _WEEK_HOURS

# Exponential decay factor applied per week of history when computing an account's level.
_WEEKLY_DECAY = 0.4
# Chat count at which an account's own weekly seasonality has the same weight as the pooled one.
_POOLED_CHATS = 5_000


def forecast_week(records: DataFrame, origin: datetime) -> ModelRun:
    """Forecast the 168 hours from ``origin`` for each account that had chats before it.

    A forecast is the account's recent weekly level times the share of weekly chats in that local
    hour. Shares for small accounts are shrunk towards the pooled shares of all accounts.
    ``actual_chats`` is for evaluation only. The baseline is the hourly mean of the last 28 days.
    """
    origin_seconds = unix_seconds(lit(origin))
    hour = col("hour")
    hour_start = timestamp_seconds(origin_seconds + hour * HOUR_SECONDS)
    hour_of_week = (
        DESK_HOURS.weekday(hour_start) * 24 + DESK_HOURS.hour(hour_start)
    ).alias("slot")

    hour_offset = floor(
        (unix_seconds(START_COLUMN) - origin_seconds) / HOUR_SECONDS
    ).alias("hour")
    chats = get_dated_chats(records, "accountId").dropna(subset=["accountId"])
    hourly_counts = materialize(
        chats.groupBy("accountId", hour_offset).count(), "hourly-chats"
    )
    history = hourly_counts.filter(hour < 0)

    account_profiles = history.groupBy("accountId", hour_of_week).agg(
        F.sum("count").alias("own_chats")
    )
    pooled_profile = account_profiles.groupBy("slot").agg(
        F.sum("own_chats").alias("chats")
    )
    pooled_profile = pooled_profile.select(
        "slot",
        (col("chats") / F.sum("chats").over(Window.partitionBy())).alias(
            "pooled_share"
        ),
    )
    smoothed_share = (col("own_chats") + _POOLED_CHATS * col("pooled_share")) / (
        col("all_chats") + _POOLED_CHATS
    )
    forecast = (
        _compute_weekly_levels(history)
        .withColumn("hour", explode(sequence(lit(0), lit(_WEEK_HOURS - 1))))
        .select("*", hour_of_week)
        .join(account_profiles, ["accountId", "slot"], "left")
        .join(pooled_profile, "slot", "left")
        .join(hourly_counts, ["accountId", "hour"], "left")
        .fillna(0, ["own_chats", "pooled_share", "count"])
        .select(
            "accountId",
            hour_start.alias("hour_start"),
            col("count").alias("actual_chats"),
            (col("level") * smoothed_share).alias("forecast_chats"),
        )
    )
    forecast = materialize(forecast, "forecast")
    return ModelRun(forecast, _METRIC, *_compute_forecast_errors(forecast, history))


def _compute_weekly_levels(history: DataFrame) -> DataFrame:
    """Compute each account's ``level``: exponentially weighted mean weekly chats since its first week."""
    weeks_ago = floor((-1 - col("hour")) / _WEEK_HOURS)
    total_weight = (1 - F.pow(_WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (
        1 - _WEEKLY_DECAY
    )
    level = F.sum(col("count") * F.pow(_WEEKLY_DECAY, weeks_ago)) / total_weight
    return history.groupBy("accountId").agg(
        level.alias("level"), F.sum("count").alias("all_chats")
    )


def _compute_forecast_errors(
    forecast: DataFrame, history: DataFrame
) -> tuple[float | None, float | None]:
    recent_history = history.filter(col("hour") >= -_BASELINE_HOURS)
    hourly_mean = recent_history.agg(
        coalesce(F.sum("count"), lit(0)) / _BASELINE_HOURS
    ).scalar()
    actual = F.sum("actual_chats")
    errors = forecast.groupBy("hour_start").agg(
        (F.sum("forecast_chats") - actual).alias("model"),
        (hourly_mean - actual).alias("baseline"),
    )
    return errors.agg(avg(F.abs("model")), avg(F.abs("baseline"))).first()
