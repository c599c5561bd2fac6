"""Logistic regression for the probability that a segment exceeds the threshold in the next five minutes.

The main features are piecewise-linear terms of the margin between the percentage and the threshold,
along with the margin's trend. A NaN percentage counts as exceeding but has a null margin, which lets
the model distinguish such bad readings from real congestion.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock, traffic
from speedspan.models.linear import Features, LinearModel, hinge, fit_linear
from speedspan.operators.readings import filter_timed_readings, with_usual_speed
from speedspan.scaling.blocks import assign_overlapping_blocks

FALLBACK_EXCEEDANCE_MODEL = LinearModel(-4.0, {"exceeding": 5.0})


def features() -> Features:
    margin = F.col("margin")
    margin_change = F.col("margin") - F.col("margin_before")
    return {
        "exceeding": F.col("exceeds_now").cast("int"),
        "exceeded_before": F.zeroifnull(F.col("exceeded_before").cast("int")),
        "approaching": hinge(margin, -0.35),
        "near": hinge(margin, -0.1),
        "far_beyond": hinge(margin, 0.1),
        "rising": hinge(margin_change),
        "falling": hinge(-margin_change),
        "slowdown": hinge(F.col("slowdown"), 0.15),
        "weekly_jams": hinge(F.col("weekly_jams")),
    }


def cases(readings: DataFrame, threshold: float = traffic.THRESHOLD) -> DataFrame:
    """Build one example per segment and slot: its end-of-slot state and the nullable label ``exceeds_next``.

    ``margin`` is the distance from the threshold and ``slowdown`` the drop from the usual speed, both as
    fractions. ``weekly_jams`` measures how far past congestion pulls the weekly mean below the median.
    """
    percent = F.col("rata2_prosen_kec")
    margin = F.when(
        ~traffic.is_missing(percent),
        F.greatest(F.least((percent - threshold) / 100, F.lit(1)), F.lit(-1)),
    )
    usual_speed = F.when(F.col("usual_speed") >= 1, F.col("usual_speed"))
    slots = (
        with_usual_speed(filter_timed_readings(readings))
        .groupBy("nama_segment", "slot")
        .agg(
            F.bool_or(traffic.exceeds(threshold)).alias("exceeds_now"),
            F.max(margin).alias("margin"),
            F.max(1 - traffic.usable_or_null() / usual_speed).alias("slowdown"),
            F.max(1 - F.col("weekly_mean") / usual_speed).alias("weekly_jams"),
        )
    )
    segment_window = Window.partitionBy("block", "nama_segment").orderBy("slot")

    def get_value_at_offset(name: str, offset: int) -> Column:
        return F.when(
            F.lead("slot", offset).over(segment_window) == F.col("slot") + offset,
            F.lead(name, offset).over(segment_window),
        )

    return (
        assign_overlapping_blocks(slots, "slot", clock.SLOTS_PER_DAY, behind=1, ahead=1)
        .withColumns(
            {
                "margin_before": get_value_at_offset("margin", -1),
                "exceeded_before": get_value_at_offset("exceeds_now", -1),
                "exceeds_next": get_value_at_offset("exceeds_now", 1),
            }
        )
        .filter(F.col("own"))
        .drop("block", "own")
    )


def fit(examples: DataFrame, before: date) -> LinearModel:
    """Fit on the examples whose label was known before the cutoff date."""
    training = examples.filter(
        F.isnotnull("exceeds_next") & (F.col("slot") + 1 < clock.date_to_slot(before))
    )
    return fit_linear(
        training,
        features(),
        F.col("exceeds_next"),
        FALLBACK_EXCEEDANCE_MODEL,
        family="binomial",
        penalty=1e-4,
    ).rounded()


def score(examples: DataFrame, model: LinearModel) -> DataFrame:
    return examples.select(
        "nama_segment",
        clock.slot_start("slot").alias("slot_start"),
        "exceeds_now",
        "exceeds_next",
        (1 / (1 + F.exp(-model.predictor(features())))).alias("probability"),
    )
