"""Calendar features from a wall-clock timestamp (no zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meal periods by hour of day: 5-9 breakfast (1), 10-13 lunch (2), 14-16 afternoon (3),
# 17-21 dinner (4), any other hour late night (5).
MEAL_PERIODS = ((5, 9, 1), (10, 13, 2), (14, 16, 3), (17, 21, 4))
OTHER_MEAL = 5

# Weekend days as numbered by dayofweek (Sunday = 1, Saturday = 7).
WEEKEND_DAYS = (1, 7)


def meal_period(ts: str | Column) -> Column:
    h = F.hour(ts)
    expr = None
    for lo, hi, code in MEAL_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(OTHER_MEAL)).cast("int")


def is_weekend(ts: str | Column, weekend_days=WEEKEND_DAYS) -> Column:
    return F.dayofweek(ts).isin(*weekend_days)


def calendar_columns(ts: str = "ts", weekend_days=WEEKEND_DAYS) -> list[Column]:
    """day_key (yyyyMMdd), hour, weekday (Sunday = 1), weekend and meal columns."""
    return [
        F.date_format(ts, "yyyyMMdd").alias("day_key"),
        F.hour(ts).cast("int").alias("hour"),
        F.dayofweek(ts).cast("int").alias("weekday"),
        is_weekend(ts, weekend_days).alias("weekend"),
        meal_period(ts).alias("meal"),
    ]
