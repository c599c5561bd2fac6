"""Plans that train a model on the days before ``holdout_from``, save it, and score the holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.functions.clock import date_to_slot
from speedspan.models import episode_forecast, expected_speed, imputation, segment_types
from speedspan.models import exceedance_forecast as exceedance_model
from speedspan.models import speed_forecast as speed_model
from speedspan.sources.tables import Tables
from speedspan.workspace import cut_lineage, resolve_job_folder

HOLDOUT_FROM = date(2024, 3, 11)


def baseline_weights_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict expected speed from learned per-week weights, alongside the unweighted twelve-week mean."""
    examples = cut_lineage(expected_speed.cases(Tables(spark, data_dir).readings))
    model = expected_speed.fit(examples, holdout_from)
    model.save(spark, resolve_job_folder(spark, work_dir, "expected_speed_model"))
    return expected_speed.score(_filter_holdout(examples, holdout_from), model)


def exceedance_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict each segment's exceedance probability for the next five minutes, alongside the actual outcome."""
    examples = cut_lineage(
        exceedance_model.cases(Tables(spark, data_dir).readings).filter(
            F.isnotnull("exceeds_next")
        )
    )
    model = exceedance_model.fit(examples, holdout_from)
    model.save(spark, resolve_job_folder(spark, work_dir, "exceedance_model"))
    return exceedance_model.score(_filter_holdout(examples, holdout_from), model)


def speed_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict each segment's speed fifteen minutes ahead, alongside the actual speed."""
    examples = cut_lineage(
        speed_model.cases(Tables(spark, data_dir).readings).filter(
            F.isnotnull("speed_later")
        )
    )
    model = speed_model.fit(examples, holdout_from)
    model.save(spark, resolve_job_folder(spark, work_dir, "speed_model"))
    return speed_model.score(_filter_holdout(examples, holdout_from), model)


def episode_duration_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict each episode's duration and upstream extent at its start, alongside the actual outcome."""
    tables = Tables(spark, data_dir)
    examples = cut_lineage(
        episode_forecast.cases(tables.readings, tables.relation, tables.volume_counts)
    )
    model = episode_forecast.fit(examples, holdout_from)
    model.save(spark, resolve_job_folder(spark, work_dir, "episode_model"))
    return episode_forecast.score(_filter_holdout(examples, holdout_from), model)


def segment_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listed segments into four types by speed, variability and congestion."""
    tables = Tables(spark, data_dir)
    return segment_types.cluster_segments(
        segment_types.compute_segment_features(tables.readings, tables.relation)
    )


def history_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each reading's missing weekly speeds and compute a non-null twelve-week mean."""
    tables = Tables(spark, data_dir)
    return imputation.impute_history(tables.readings, tables.relation)


def _filter_holdout(examples: DataFrame, holdout_from: date) -> DataFrame:
    return examples.filter(F.col("slot") >= date_to_slot(holdout_from))
