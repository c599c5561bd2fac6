"""Forecast a congestion episode's duration and upstream queue reach from its first slot.

Duration uses a two-part model: logistic regression for whether the episode is a single-slot spike,
and a Weibull survival model for longer episodes. If polling stopped before an episode ended
(``cleared`` is false), its duration is right-censored, so the forecast is of the true duration rather
than the observed one. Reach is the peak number of consecutive upstream segments that exceed the
threshold together with the segment; Poisson regression predicts its growth beyond the current queue.
All three models use only data available by the end of the first slot.
"""

import functools
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import THRESHOLD
from speedspan.models import exceedance_forecast
from speedspan.models.linear import (
    Features,
    LinearModel,
    hinge,
    fit_linear,
    fit_survival,
)
from speedspan.operators.congestion import slots_to_cells, find_queues
from speedspan.operators.relation import adjacent_segments, segment_positions
from speedspan.operators.volumes import compute_hourly_flows
from speedspan.scaling.blocks import find_consecutive_runs
from speedspan.scaling.joins import join_large
from speedspan.workspace import cut_lineage

_ONSET_COLUMNS = (
    "slot",
    "margin",
    "margin_before",
    "slowdown",
    "weekly_jams",
    "behind",
    "ahead",
)
# The range join between segments and queues is binned into blocks of 16 positions.
_POSITION_BITS = 4


class EpisodeModel(NamedTuple):
    spike: LinearModel
    duration: LinearModel
    growth: LinearModel

    def save(self, spark: SparkSession, folder: str) -> None:
        for name, submodel in self._asdict().items():
            submodel.save(spark, f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EpisodeModel":
        return cls(
            *(LinearModel.load(spark, f"{folder}/{name}") for name in cls._fields)
        )


# Defaults for when there is too little training data: a quarter of episodes are spikes, the rest last
# about three slots, and queues grow by half a segment.
FALLBACK_EPISODE_MODEL = EpisodeModel(
    LinearModel(math.log(1 / 3), {}),
    LinearModel(math.log(4), {}),
    LinearModel(math.log(0.5), {}),
)


def features() -> Features:
    margin = F.col("margin")
    is_isolated = (F.col("behind") + F.col("ahead") == 0).cast("int")
    margin_increase = hinge(margin - F.col("margin_before"))
    return {
        "glitch": (margin.isNull() | (margin < 0)).cast("int"),
        "margin_depth": F.sqrt(hinge(margin)),
        "slowdown_depth": hinge(F.col("slowdown")),
        "suddenness": margin_increase,
        "alone": is_isolated,
        "lone_spike": is_isolated * margin_increase,
        "lone_build_up": is_isolated * hinge(F.col("margin_before"), -0.4),
        "lone_after_silence": is_isolated * F.isnull("margin_before").cast("int"),
        "recurrence": hinge(F.col("weekly_jams")),
        "queue_behind": F.log1p("behind"),
        "queue_ahead": F.log1p("ahead"),
        "upstream_silent": F.isnull("upstream_margin").cast("int"),
        "upstream_pressure": hinge(F.col("upstream_margin"), -0.5),
        "downstream_pressure": hinge(F.col("downstream_margin"), -0.3),
        "downstream_standstill": hinge(F.col("downstream_margin"), 0.1),
        "downstream_worsening": hinge(F.col("downstream_change")),
        "downstream_easing": hinge(-F.col("downstream_change")),
        "flow_unknown": F.isnull("flow").cast("int"),
        "traffic": F.log1p(F.zeroifnull("flow") / 1000),
    }


def cases(
    readings: DataFrame,
    relation: DataFrame,
    counts: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Build one example per episode: the state at its first ``slot`` and the labels ``slots``, ``cleared`` and ``reach``."""
    states = cut_lineage(exceedance_forecast.cases(readings, threshold))
    exceeding = states.filter(F.col("exceeds_now"))
    episode_slots = (
        exceeding.join(
            _compute_queue_positions(exceeding, relation),
            ["nama_segment", "slot"],
            "left",
        )
        .fillna(0, ["behind", "ahead"])
        .select(
            "nama_segment",
            "slot",
            F.struct(*_ONSET_COLUMNS).alias("onset"),
            F.col("behind").alias("reach"),
            F.col("exceeds_next").eqNullSafe(False).alias("cleared"),
        )
    )
    episodes = find_consecutive_runs(
        episode_slots,
        ["nama_segment"],
        "slot",
        {"onset": F.min, "reach": F.max, "cleared": F.max},
    )
    onsets = exceeding.filter(~F.col("exceeded_before").eqNullSafe(True)).select(
        "nama_segment", "slot"
    )
    # The current hour's count is not available yet, so use the previous hour's flow as a proxy.
    return (
        episodes.select(
            "nama_segment",
            "onset.*",
            F.col("run_length").alias("slots"),
            "cleared",
            "reach",
        )
        .transform(
            join_large,
            _get_neighbour_margins(onsets, states, relation),
            ["nama_segment", "slot"],
            "left",
        )
        .withColumn(
            "hour_no", clock.seconds_to_epoch_hour(clock.slot_to_seconds("slot")) - 1
        )
        .transform(
            join_large,
            compute_hourly_flows(counts),
            ["hour_no", "nama_segment"],
            "left",
        )
    )


def fit(examples: DataFrame, before: date) -> EpisodeModel:
    """Fit on the data available before the cutoff date. Episodes still ongoing at the cutoff are right-censored."""
    slots = F.col("slots")
    slots_to_cutoff = clock.date_to_slot(before) - F.col("slot")
    training = examples.filter(slots_to_cutoff > 0)
    feature_columns = features()
    ended = F.col("cleared") & (slots < slots_to_cutoff)
    observed_slots = F.least(slots, slots_to_cutoff)
    is_sustained = observed_slots > 1
    queue_growth = F.col("reach") - F.col("behind")
    fit_penalised = functools.partial(fit_linear, penalty=0.01)
    # Each fit is a long sequence of short Spark jobs, so run all three concurrently.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                fit_penalised,
                training.filter(is_sustained | ended),
                feature_columns,
                ~is_sustained,
                FALLBACK_EPISODE_MODEL.spike,
                "binomial",
            ),
            pool.submit(
                fit_survival,
                training.filter(is_sustained),
                feature_columns,
                observed_slots,
                ended,
                FALLBACK_EPISODE_MODEL.duration,
            ),
            pool.submit(
                fit_penalised,
                training.filter(slots < slots_to_cutoff),
                feature_columns,
                queue_growth,
                FALLBACK_EPISODE_MODEL.growth,
                "poisson",
            ),
        ]
    return EpisodeModel(*(future.result().rounded(4) for future in futures))


def score(examples: DataFrame, model: EpisodeModel) -> DataFrame:
    """Predict the median and 90th percentile duration and the expected reach, alongside the actual outcome.

    The two parts of the duration model are exposed as ``spike_chance`` and the median ``minutes_if_lasting``.
    """

    def predict_minutes(
        quantile: float, spike_probability: Column = F.col("spike_chance")
    ) -> Column:
        cumulative_hazard = F.log(
            F.greatest((1 - spike_probability) / (1 - quantile), F.lit(1.0))
        )
        return (
            F.greatest(
                F.col("time_scale") * cumulative_hazard**model.duration.scale, F.lit(1)
            )
            * clock.SLOT_MINUTES
        )

    feature_columns = features()
    spike_odds, time_scale, growth = (
        F.exp(submodel.predictor(feature_columns)) for submodel in model
    )
    predictions = {
        "spike_chance": 1 - 1 / (1 + spike_odds),
        "time_scale": time_scale,
        "growth": growth,
    }
    return examples.withColumns(predictions).select(
        "nama_segment",
        clock.slot_start("slot").alias("start_slot"),
        predict_minutes(0.5).alias("forecast_minutes"),
        predict_minutes(0.9).alias("forecast_minutes_p90"),
        "spike_chance",
        predict_minutes(0.5, spike_probability=F.lit(0)).alias("minutes_if_lasting"),
        F.col("behind").alias("reach_now"),
        (F.col("behind") + F.col("growth")).alias("forecast_reach"),
        (F.col("slots") * clock.SLOT_MINUTES).alias("episode_minutes"),
        "cleared",
        "reach",
    )


def _get_neighbour_margins(
    onsets: DataFrame, states: DataFrame, relation: DataFrame
) -> DataFrame:
    """Return the upstream and downstream neighbours' margins, and the downstream change, at each episode's first slot."""
    margins = states.select(
        F.col("nama_segment").alias("neighbour"), "slot", "margin", "margin_before"
    )
    margin = F.col("margin")
    is_downstream = F.col("is_downstream")
    return (
        join_large(onsets, adjacent_segments(relation), ["nama_segment"])
        .transform(join_large, margins, ["slot", "neighbour"])
        .groupBy("nama_segment", "slot")
        .agg(
            F.max(F.when(~is_downstream, margin)).alias("upstream_margin"),
            F.max(F.when(is_downstream, margin)).alias("downstream_margin"),
            F.max(F.when(is_downstream, margin - F.col("margin_before"))).alias(
                "downstream_change"
            ),
        )
    )


def _compute_queue_positions(exceeding: DataFrame, relation: DataFrame) -> DataFrame:
    """Compute the queue length ``behind`` and ``ahead`` of each exceeding segment in each slot."""
    position = F.col("nomor")
    start = F.col("run_start")
    end = F.col("run_end")
    blocks = F.sequence(
        F.shiftright(start, _POSITION_BITS), F.shiftright(end, _POSITION_BITS)
    )
    queue_blocks = find_queues(slots_to_cells(exceeding, relation)).withColumn(
        "block", F.explode(blocks)
    )
    return (
        exceeding.join(segment_positions(relation), "nama_segment")
        .withColumn("block", F.shiftright(position, _POSITION_BITS))
        .join(queue_blocks, ["slot", "nama_ruas", "block"])
        .filter(position.between(start, end))
        .groupBy("nama_segment", "slot")
        .agg(
            F.max(position - start).alias("behind"),
            F.max(end - position).alias("ahead"),
        )
    )
