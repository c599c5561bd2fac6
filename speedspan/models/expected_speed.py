"""Estimate expected speed with a learned weight for each of the twelve weeks, instead of their unweighted mean."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import WEEK_SPEED_COLUMNS, all_speeds_valid, fixed_mean
from speedspan.models.linear import Features, LinearModel, fit_linear
from speedspan.operators.readings import each_once, filter_timed_readings

UNWEIGHTED_MEAN_MODEL = LinearModel(
    0.0, dict.fromkeys(WEEK_SPEED_COLUMNS, 1 / len(WEEK_SPEED_COLUMNS))
)


def features() -> Features:
    return {name: F.col(name) for name in WEEK_SPEED_COLUMNS}


def cases(readings: DataFrame) -> DataFrame:
    """Return the deduplicated, timestamped readings whose current and weekly speeds are all valid."""
    speed_columns = ("kec_saat_ini", *WEEK_SPEED_COLUMNS)
    return each_once(
        filter_timed_readings(readings.filter(all_speeds_valid(speed_columns))),
        "slot",
        *speed_columns
    )


def fit(examples: DataFrame, before: date) -> LinearModel:
    """Fit ordinary least squares on the examples before the cutoff date."""
    training = examples.filter(F.col("slot") < clock.date_to_slot(before))
    return fit_linear(
        training, features(), F.col("kec_saat_ini"), untrained=UNWEIGHTED_MEAN_MODEL
    )


def score(examples: DataFrame, model: LinearModel) -> DataFrame:
    return examples.select(
        "reading_id",
        "nama_segment",
        "kec_saat_ini",
        fixed_mean().alias("avg_kec"),
        model.predictor(features()).alias("expected_speed"),
    )
