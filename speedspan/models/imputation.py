"""Impute missing values in a reading's twelve-week history, so that its baseline is never null.

A missing week is first estimated as the mean of the reading's other weeks. The estimate is then
corrected using the same week's speeds in the segment's surrounding slots and on neighbouring segments.
The weight of each source is learned from the observed weeks, holding out one at a time.
Only incomplete readings are joined to donors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions import clock, traffic
from speedspan.functions.traffic import WEEK_SPEED_COLUMNS
from speedspan.models.linear import Features, LinearModel, fit_linear
from speedspan.operators.readings import (
    each_once,
    filter_timed_readings,
    trim_segment_names,
    with_seconds,
)
from speedspan.operators.relation import adjacent_segments
from speedspan.scaling.joins import join_large, join_salted
from speedspan.workspace import cut_lineage, persisted

# Maps each donor source to its distance in slots; distance 0 means neighbouring segments in the same slot.
_DONOR_SOURCES = {"adjacent": 1, "nearby": 2, "neighbour": 0}

FALLBACK_IMPUTATION_MODEL = LinearModel(
    0.0, {"adjacent_gap": 1.0, "nearby_gap_alone": 1.0, "neighbour_swing_alone": 0.5}
)


def impute_history(readings: DataFrame, relation: DataFrame) -> DataFrame:
    """Return deduplicated readings with all twelve weeks filled, the ``imputed_weeks`` count and ``avg_kec``.

    Fault codes and NaN are treated as missing; valid values are left unchanged.
    """
    is_complete = F.coalesce(traffic.all_speeds_valid(WEEK_SPEED_COLUMNS), F.lit(False))
    with persisted(_prepare_readings(readings.filter(~is_complete))) as incomplete:
        donor_speeds = _aggregate_donor_speeds(
            _build_donor_profiles(readings), incomplete, relation
        )
        enriched = cut_lineage(
            join_salted(incomplete, donor_speeds, ["nama_segment", "slot"], "left")
        )
    global_mean = _compute_global_mean_speed(enriched)
    if global_mean is None:
        global_mean = _compute_global_mean_speed(
            each_once(readings, "kec_saat_ini", *WEEK_SPEED_COLUMNS)
        )
    model = _fit_correction_model(enriched, global_mean)

    def impute_speed(speed: Column, week: Column) -> Column:
        baseline = _estimate_baseline(F.col("known_mean"), week, global_mean)
        return F.coalesce(
            speed,
            traffic.clip_speed(
                baseline + model.predictor(_build_features(baseline, week))
            ),
        )

    imputed = enriched.withColumn(
        "weeks", F.transform(F.array(*WEEK_SPEED_COLUMNS), impute_speed)
    ).withColumns(
        {name: F.get("weeks", week) for week, name in enumerate(WEEK_SPEED_COLUMNS)}
    )
    complete = each_once(
        trim_segment_names(readings.filter(is_complete)), *WEEK_SPEED_COLUMNS
    ).withColumn("imputed_weeks", F.lit(0))
    return complete.unionByName(imputed.select(*complete.columns)).withColumn(
        "avg_kec", traffic.fixed_mean()
    )


def _prepare_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and set invalid speeds to null. ``slot`` is null if the segment or timestamp is missing."""
    slot = F.when(F.col("nama_segment") != "", clock.seconds_to_slot("seconds"))
    speed_columns = ("kec_saat_ini", *WEEK_SPEED_COLUMNS)
    return each_once(
        with_seconds(trim_segment_names(readings)), slot.alias("slot"), *speed_columns
    ).withColumns(
        {
            **{name: traffic.usable_or_null(name) for name in speed_columns},
            "imputed_weeks": len(WEEK_SPEED_COLUMNS)
            - F.size(traffic.filter_valid_speeds()),
            "known_mean": traffic.usable_mean(),
        }
    )


def _compute_global_mean_speed(readings: DataFrame) -> float | None:
    """Compute the overall mean speed, the final fallback for readings with no valid speeds or donors."""
    mean = F.coalesce(F.avg(traffic.usable_mean()), F.avg(traffic.usable_or_null()))
    return readings.agg(F.round(mean, 1)).first()[0]


def _build_donor_profiles(readings: DataFrame) -> DataFrame:
    """Return the valid weekly speeds of the latest reading for each ``donor`` segment and ``donor_slot``."""
    return (
        filter_timed_readings(readings)
        .groupBy(
            F.col("slot").alias("donor_slot"), F.col("nama_segment").alias("donor")
        )
        .agg(
            *(
                F.max_by(traffic.usable_or_null(name), "reading_id").alias(name)
                for name in WEEK_SPEED_COLUMNS
            )
        )
        .withColumn("known_mean", traffic.usable_mean())
    )


def _aggregate_donor_speeds(
    profiles: DataFrame, incomplete: DataFrame, relation: DataFrame
) -> DataFrame:
    """For each incomplete segment and slot, return each source's twelve mean speeds (``weeks``) and their ``mean``."""
    mean_exprs = [
        F.avg(name).alias(name) for name in ("known_mean", *WEEK_SPEED_COLUMNS)
    ]
    incomplete_keys = incomplete.select("nama_segment", "slot").dropna().distinct()
    temporal_donors = incomplete_keys.select(
        "*",
        F.col("nama_segment").alias("donor"),
        F.explode(F.lit([-2, -1, 1, 2])).alias("shift"),
    )
    spatial_donors = adjacent_segments(relation).select(
        "nama_segment", F.col("neighbour").alias("donor"), F.lit(0).alias("shift")
    )

    profile = F.struct(
        F.array(*WEEK_SPEED_COLUMNS).alias("weeks"), F.col("known_mean").alias("mean")
    )
    return (
        temporal_donors.unionByName(
            join_large(incomplete_keys, spatial_donors, ["nama_segment"])
        )
        .withColumn("donor_slot", F.col("slot") + F.col("shift"))
        .transform(join_large, profiles, ["donor_slot", "donor"])
        .repartition("nama_segment", "slot")
        .groupBy("nama_segment", "slot", F.abs("shift").alias("distance"))
        .agg(*mean_exprs)
        .groupBy("nama_segment", "slot")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("distance", profile))).alias(
                "at"
            )
        )
        .select(
            "nama_segment",
            "slot",
            *(
                F.col("at")[distance].alias(name)
                for name, distance in _DONOR_SOURCES.items()
            ),
        )
    )


def _fit_correction_model(
    enriched: DataFrame, global_mean: float | None
) -> LinearModel:
    """Fit a model of each observed week's residual from its leave-one-out baseline."""
    week = F.col("week")
    speed = F.col("speed")
    observed_count = len(WEEK_SPEED_COLUMNS) - F.col("imputed_weeks")
    other_weeks_mean = F.try_divide(
        F.col("known_mean") * observed_count - speed, observed_count - 1
    )
    examples = (
        enriched.select(
            "*", F.posexplode(F.array(*WEEK_SPEED_COLUMNS)).alias("week", "speed")
        )
        .filter(speed.isNotNull())
        .withColumn("level", _estimate_baseline(other_weeks_mean, week, global_mean))
    )
    baseline = F.col("level")
    return fit_linear(
        examples,
        _build_features(baseline, week),
        speed - baseline,
        FALLBACK_IMPUTATION_MODEL,
        penalty=0.01,
    ).rounded()


def _get_source_speed(source: str, week: Column) -> Column:
    return F.get(f"{source}.weeks", week)


def _estimate_baseline(
    other_weeks_mean: Column, week: Column, global_mean: float | None
) -> Column:
    """Return the initial estimate for a week from the highest-priority non-null source."""
    donor_speeds = (_get_source_speed(source, week) for source in _DONOR_SOURCES)
    return F.coalesce(
        other_weeks_mean, *donor_speeds, "kec_saat_ini", F.lit(global_mean)
    )


def _build_features(baseline: Column, week: Column) -> Features:
    """Build each source's correction features. A source has a separate weight when higher-priority ones are missing."""
    adjacent, nearby, neighbour = (
        _get_source_speed(source, week) for source in _DONOR_SOURCES
    )
    same_segment_speed = F.coalesce(adjacent, nearby)
    neighbour_deviation = neighbour - F.col("neighbour.mean")
    corrections = {
        "adjacent_gap": adjacent - baseline,
        "nearby_gap": F.when(adjacent.isNotNull(), nearby - baseline),
        "nearby_gap_alone": F.when(adjacent.isNull(), nearby - baseline),
        "neighbour_swing": F.when(same_segment_speed.isNotNull(), neighbour_deviation),
        "neighbour_swing_alone": F.when(
            same_segment_speed.isNull(), neighbour_deviation
        ),
    }
    return {name: F.zeroifnull(correction) for name, correction in corrections.items()}
