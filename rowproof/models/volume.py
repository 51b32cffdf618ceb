"""Forecast daily record counts to detect days with abnormally low or high volume."""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    to_date,
)

from rowproof.operators.tally import generate_constant_rows, union_and_sum

ALERT_FACTOR = 2


@dataclass(frozen=True)
class VolumeModel:
    """A linear trend starting at ``first_day``, with multiplicative weekday seasonality (Monday to Sunday)."""

    first_day: date
    level: float
    growth: float
    weekday_factors: tuple[float, ...]

    @classmethod
    def learn(cls, orders: DataFrame, first_day: date, last_day: date) -> "VolumeModel":
        """Fit the model to daily record counts, excluding outages and spikes.

        A day is treated as an outlier if its count is far from the median for its weekday.
        """
        daily_counts = (
            count_daily_records(orders, first_day, last_day)
            .orderBy("sent_day")
            .collect()
        )
        volume = np.array([row.actual_records for row in daily_counts], dtype=float)
        elapsed_days = np.arange(len(volume))
        weekday = (elapsed_days + first_day.weekday()) % 7
        medians = np.array([np.median(volume[weekday == day]) for day in weekday])
        is_inlier = (
            (volume > 0)
            & (volume * ALERT_FACTOR >= medians)
            & (volume <= medians * ALERT_FACTOR)
        )
        if is_inlier.sum() < 2:
            return cls(first_day, float(volume.mean()), 0.0, (1.0,) * 7)
        growth, level = np.polyfit(
            elapsed_days[is_inlier],
            volume[is_inlier] / medians[is_inlier],
            1,
            w=np.sqrt(medians[is_inlier]),
        )
        trend = level + growth * elapsed_days
        weekday_masks = [is_inlier & (weekday == day) for day in range(7)]
        factors = [
            float(volume[mask].sum() / trend[mask].sum()) if mask.any() else 0.0
            for mask in weekday_masks
        ]
        return cls(first_day, float(level), float(growth), tuple(factors))

    def expected(self, day: Column) -> Column:
        trend = self.level + self.growth * datediff(day, lit(self.first_day))
        return greatest(
            trend * lit(list(self.weekday_factors))[F.weekday(day)], lit(0.0)
        )


def detect_volume_anomalies(
    model: VolumeModel, orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return actual and expected daily counts, flagging days below half or above twice the expected count."""
    actual = col("actual_records")
    expected = col("expected_records")
    daily_counts = count_daily_records(orders, first_day, last_day).withColumn(
        "expected_records", model.expected(col("sent_day"))
    )
    return daily_counts.withColumn(
        "alert", (actual * ALERT_FACTOR < expected) | (actual > expected * ALERT_FACTOR)
    )


def count_daily_records(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the records sent per day in an inclusive date range, filling missing days with 0."""
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (first_day, last_day + timedelta(days=1))
    )
    orders_in_range = orders.filter((col("sent_at") >= start) & (col("sent_at") < end))
    unit_counts = orders_in_range.select(
        to_date("sent_at").alias("sent_day"), lit(1).alias("actual_records")
    )
    date_spine = generate_constant_rows(
        orders.sparkSession,
        explode(sequence(lit(first_day), lit(last_day))).alias("sent_day"),
    )
    return union_and_sum([unit_counts, date_spine], ["sent_day"])
