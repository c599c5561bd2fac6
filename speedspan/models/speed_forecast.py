"""Forecast a segment's speed fifteen minutes ahead.

The model predicts the change from the current speed, mainly as reversion to the usual speed at a
rate that depends on the severity and duration of the slowdown. Features are zero when history or
recent slots are missing, which biases the forecast towards "no change".
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock, traffic
from speedspan.models.linear import Features, LinearModel, hinge, fit_linear
from speedspan.operators.readings import filter_timed_readings, with_usual_speed
from speedspan.scaling.blocks import assign_overlapping_blocks

HORIZON_SLOTS = 3
RECENT_SLOTS = 6

PERSISTENCE_MODEL = LinearModel(0.0, {})


def features() -> Features:
    current_speed = F.col("speed_now")
    usual_speed = F.col("usual_speed")
    recent_mean = F.col("recent_mean")
    shortfall = F.zeroifnull(usual_speed - current_speed)
    speed_drop = F.col("speed_before") - current_speed
    return {
        "shortfall": shortfall,
        "deep_shortfall": hinge(shortfall, 15),
        "standstill": hinge(shortfall, 45),
        "surplus": hinge(-shortfall, 15),
        "weekly_jams": F.zeroifnull(usual_speed - F.col("weekly_mean")),
        "slowing": hinge(speed_drop),
        "recovering": hinge(-speed_drop),
        "below_recent": F.zeroifnull(recent_mean - current_speed),
        "lasting_shortfall": F.least(
            hinge(shortfall), hinge(usual_speed - recent_mean)
        ),
    }


def cases(readings: DataFrame) -> DataFrame:
    """Build one example per segment and slot: its end-of-slot state and the nullable target ``speed_later``."""
    slots = (
        with_usual_speed(filter_timed_readings(readings.filter(traffic.usable())))
        .withColumnRenamed("kec_saat_ini", "speed_now")
        .groupBy("nama_segment", "slot")
        .agg(
            *(
                F.max_by(name, "reading_id").alias(name)
                for name in ("speed_now", "usual_speed", "weekly_mean")
            )
        )
    )
    segment_window = Window.partitionBy("block", "nama_segment").orderBy("slot")
    mean_speed = F.avg("speed_now")
    return (
        assign_overlapping_blocks(
            slots, "slot", clock.SLOTS_PER_DAY, behind=RECENT_SLOTS, ahead=HORIZON_SLOTS
        )
        .withColumns(
            {
                "speed_before": mean_speed.over(segment_window.rangeBetween(-1, -1)),
                "recent_mean": mean_speed.over(
                    segment_window.rangeBetween(-RECENT_SLOTS, -1)
                ),
                "speed_later": mean_speed.over(
                    segment_window.rangeBetween(HORIZON_SLOTS, HORIZON_SLOTS)
                ),
            }
        )
        .filter(F.col("own"))
        .drop("block", "own")
    )


def fit(examples: DataFrame, before: date) -> LinearModel:
    """Fit ridge regression on the examples whose target was known before the cutoff date."""
    training = examples.filter(
        F.isnotnull("speed_later")
        & (F.col("slot") + HORIZON_SLOTS < clock.date_to_slot(before))
    )
    speed_change = F.col("speed_later") - F.col("speed_now")
    return fit_linear(
        training, features(), speed_change, PERSISTENCE_MODEL, penalty=0.1
    ).rounded()


def score(examples: DataFrame, model: LinearModel) -> DataFrame:
    return examples.withColumn(
        "estimate", F.col("speed_now") + model.predictor(features())
    ).select(
        "nama_segment",
        clock.slot_start("slot").alias("slot_start"),
        "speed_now",
        "speed_later",
        traffic.clip_speed(F.col("estimate")).alias("forecast_speed"),
    )
