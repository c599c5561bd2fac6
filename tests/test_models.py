"""The models on held-out data: they beat the obvious guess, and never look into the future."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import WEEK_SPEED_COLUMNS, all_speeds_valid, fixed_mean
from speedspan.models import (
    episode_forecast,
    exceedance_forecast,
    imputation,
    segment_types,
    speed_forecast,
)
from speedspan.models.linear import LinearModel
from speedspan.plans import forecasts
from speedspan.plans.sql import statement, with_shared_views
from speedspan.sources.schemas import VOLUME_COUNTS
from speedspan.sources.tables import Tables
from speedspan.workspace import persisted
from tests.builders import at, make_df, make_reading, make_readings_df, make_relation_df
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)

HOLDOUT_START = datetime(2024, 3, 11)


def mean_squared_error(errors) -> float:
    return float(np.mean(np.square(errors)))


def test_the_week_weights_are_those_of_least_squares_on_the_earlier_readings(
    spark, medium_dir, tmp_path
):
    query = "SELECT * FROM timed WHERE speed IS NOT NULL AND len(usable_weeks) = 12 ORDER BY reading_id"
    cases = run_sql(with_shared_views(query), medium_dir).to_pandas()
    design = np.c_[np.ones(len(cases)), cases[list(WEEK_SPEED_COLUMNS)]]
    earlier = cases.moment < HOLDOUT_START
    best = np.linalg.lstsq(design[earlier], cases.speed[earlier])[0]

    scored = (
        forecasts.baseline_weights_model(spark, medium_dir, str(tmp_path))
        .toPandas()
        .sort_values("reading_id")
    )
    assert list(scored.reading_id) == list(cases.reading_id[~earlier])
    np.testing.assert_allclose(
        scored.expected_speed, design[~earlier] @ best, rtol=1e-9
    )
    np.testing.assert_allclose(scored.avg_kec, cases.avg_kec[~earlier])
    saved = LinearModel.load(spark, f"{tmp_path}/expected_speed_model")
    np.testing.assert_allclose(
        [saved.intercept, *saved.weights.values()], best, atol=1e-8
    )


def test_the_exceedance_forecast_beats_no_change_and_any_constant(spark, medium_dir):
    result = forecasts.exceedance_forecast(spark, medium_dir).toArrow()
    cases = f"""WITH slots AS (SELECT segment, slot, bool_or(exceeds) AS exceeds FROM timed GROUP BY ALL)
        SELECT now.segment AS nama_segment, now.slot AS slot_start, now.exceeds AS exceeds_now,
               later.exceeds AS exceeds_next
        FROM slots now JOIN slots later ON later.segment = now.segment AND later.slot = now.slot + INTERVAL 5 MINUTE
        WHERE now.slot >= '{HOLDOUT_START}'"""
    assert_matches_sql(
        result.drop_columns("probability"), with_shared_views(cases), medium_dir
    )

    rows = result.to_pandas()
    outcome = rows.exceeds_next.astype(float)
    assert rows.probability.between(0, 1).all()
    assert mean_squared_error(rows.probability - outcome) < min(
        mean_squared_error(rows.exceeds_now - outcome), outcome.var(ddof=0)
    )


def test_the_speed_forecast_beats_no_change_and_reruns_agree(spark, medium_dir):
    result = forecasts.speed_forecast(spark, medium_dir).toArrow()
    cases = f"""SELECT now.segment AS nama_segment, now.slot AS slot_start, now.speed AS speed_now,
               later.speed AS speed_later
        FROM slot_speeds now
        JOIN slot_speeds later ON later.segment = now.segment AND later.slot = now.slot + INTERVAL 15 MINUTE
        WHERE now.slot >= '{HOLDOUT_START}'"""
    assert_matches_sql(
        result.drop_columns("forecast_speed"), with_shared_views(cases), medium_dir
    )

    rows = result.to_pandas()
    assert rows.forecast_speed.between(0, 200).all()
    assert mean_squared_error(
        rows.forecast_speed - rows.speed_later
    ) < 0.9 * mean_squared_error(rows.speed_now - rows.speed_later)
    assert_rows_equal(forecasts.speed_forecast(spark, medium_dir), collect_rows(result))


@pytest.mark.parametrize(
    "model",
    [exceedance_forecast, speed_forecast, episode_forecast],
    ids=lambda m: m.__name__,
)
def test_features_are_the_same_without_the_later_readings(spark, awkward_dir, model):
    tables = Tables(spark, awkward_dir)
    further_inputs = (
        (tables.relation, tables.volume_counts) if model is episode_forecast else ()
    )
    present = clock.date_to_slot(HOLDOUT_START.date())

    def known_before_present(readings):
        cases = model.cases(readings, *further_inputs).where(F.col("slot") < present)
        return cases.select(
            "nama_segment",
            "slot",
            *(value.alias(name) for name, value in model.features().items()),
        )

    past = tables.readings.where(
        clock.seconds_to_slot(clock.parse_clock_seconds("waktu_saat_ini")) < present
    )
    assert_rows_equal(
        known_before_present(past), collect_rows(known_before_present(tables.readings))
    )


@pytest.fixture(scope="module")
def episodes(spark, data_root, tmp_path_factory):
    """The held-out episodes of the largest tables with their forecasts; smaller ones hold too few."""
    data_dir = str(data_root / "sf0.1")
    work_dir = str(tmp_path_factory.mktemp("episodes"))
    result = forecasts.episode_duration_forecast(spark, data_dir, work_dir).toArrow()
    expected = f"""SELECT nama_segment, start_slot, episode_minutes FROM ({statement("exceedance_episodes")})
                   WHERE start_slot >= '{HOLDOUT_START}'"""
    assert_matches_sql(
        result.select(["nama_segment", "start_slot", "episode_minutes"]),
        expected,
        data_dir,
    )
    model = episode_forecast.EpisodeModel.load(spark, f"{work_dir}/episode_model")
    assert model != episode_forecast.FALLBACK_EPISODE_MODEL
    return result.to_pandas().assign(shape=1 / model.duration.scale)


def test_allowing_for_unseen_ends_the_duration_forecast_beats_any_constant(episodes):
    """The best forecast that is the same for all episodes is the Kaplan-Meier curve of the held-out ones."""
    slots = episodes.episode_minutes.to_numpy() // 5
    ended = episodes.cleared.to_numpy()

    def chance_to_outlast(count: np.ndarray):
        weibull = 0.5 ** (
            (5 * (count + 0.5) / episodes.minutes_if_lasting) ** episodes["shape"]
        )
        return np.where(count > 0, 1 - episodes.spike_chance, 1) * np.where(
            count > 1, weibull, 1
        )

    def log_likelihood(outlasts) -> float:
        return np.log(outlasts(slots - 1) - ended * outlasts(slots)).sum()

    ends = np.bincount(slots, ended)
    at_risk = ends + [np.sum(slots > count) for count in range(len(ends))]
    kaplan_meier = np.cumprod(1 - ends / np.maximum(at_risk, 1))
    assert log_likelihood(chance_to_outlast) > log_likelihood(kaplan_meier.take)

    forecast = episodes.forecast_minutes.to_numpy()
    outlasts = (slots[:, None] > slots) & ended
    concordance = (1 + np.sign(forecast[:, None] - forecast)[outlasts].mean()) / 2
    assert concordance > 0.6


def test_planted_durations_are_recovered_although_polling_stops_early(spark):
    """Deep jams last about an hour and light ones twenty minutes, but most deep ones outlast their poll."""
    chance, rows = random.Random(2), []
    for number in range(300):
        speed, typical_slots = (10.0, 12) if number % 2 else (35.0, 4)
        slots = round(typical_slots * chance.uniform(0.7, 1.3))
        for slot in range(chance.randint(2, 15)):
            figures = (100 - 1.25 * speed, speed) if slot < slots else (0.0, 80.0)
            rows.append(
                make_reading(
                    f"Segmen {number}",
                    at("08:00") + timedelta(minutes=5 * slot),
                    *figures,
                )
            )
    cases = episode_forecast.cases(
        make_readings_df(spark, rows),
        make_relation_df(spark),
        make_df(spark, [], VOLUME_COUNTS),
    )
    with persisted(cases):
        scored = episode_forecast.score(
            cases, episode_forecast.fit(cases, HOLDOUT_START.date())
        ).toPandas()

    deep = scored.nama_segment.str[-1].astype(int) % 2 == 1
    assert scored.episode_minutes[deep].median() <= 45
    np.testing.assert_allclose(
        scored.forecast_minutes, np.where(deep, 60, 20), rtol=0.1
    )


def test_most_episodes_end_within_their_90th_percentile(episodes):
    ended = episodes[episodes.cleared]
    assert 0.8 < (ended.episode_minutes <= ended.forecast_minutes_p90).mean() < 0.99


def test_the_reach_forecast_beats_any_constant(episodes):
    assert (
        mean_squared_error(episodes.forecast_reach - episodes.reach)
        < 0.8 * episodes.reach.var()
    )


def test_hidden_weeks_are_estimated_better_than_by_the_mean_of_the_others(
    spark, medium_dir
):
    tables = Tables(spark, medium_dir)
    hidden = all_speeds_valid(WEEK_SPEED_COLUMNS) & (
        F.pmod(F.xxhash64("reading_id"), 15) == 0
    )
    others = fixed_mean([name for name in WEEK_SPEED_COLUMNS if name != "kec_5"])
    truth = tables.readings.where(hidden).select(
        "reading_id", F.col("kec_5").alias("truth"), others.alias("others")
    )
    masked = tables.readings.withColumn("kec_5", F.when(~hidden, F.col("kec_5")))

    rows = (
        imputation.impute_history(masked, tables.relation)
        .join(truth, "reading_id")
        .toPandas()
    )
    assert (rows.imputed_weeks == 1).all()
    assert mean_squared_error(rows.kec_5 - rows.truth) < 0.5 * mean_squared_error(
        rows.others - rows.truth
    )


def test_imputation_fills_every_gap_and_leaves_usable_weeks_alone(spark, awkward_dir):
    given = run_sql(
        with_shared_views("SELECT * FROM once ORDER BY reading_id"), awkward_dir
    ).to_pandas()
    filled = (
        forecasts.history_imputation(spark, awkward_dir)
        .orderBy("reading_id")
        .toArrow()
        .to_pandas()
    )
    before = given[list(WEEK_SPEED_COLUMNS)].to_numpy()
    after = filled[list(WEEK_SPEED_COLUMNS)].to_numpy()
    usable = (before >= 0) & (before <= 200)

    assert list(filled.reading_id) == list(given.reading_id)
    assert ((after >= 0) & (after <= 200)).all()
    assert (after[usable] == before[usable]).all()
    assert list(filled.imputed_weeks) == list((~usable).sum(axis=1))
    np.testing.assert_allclose(filled.avg_kec, after.mean(axis=1))


def test_segment_types_are_compact_and_reruns_agree(spark, medium_dir):
    result = forecasts.segment_behaviour_clusters(spark, medium_dir)
    traits = """SELECT segment AS nama_segment, avg(speed) AS mean_speed, stddev_pop(speed) AS speed_deviation,
                       avg(exceeds::INT) AS exceeding_share
                FROM named WHERE speed IS NOT NULL AND segment IN (SELECT nama_segmen FROM segment_sections)
                GROUP BY ALL"""
    assert_matches_sql(result.drop("cluster_no"), with_shared_views(traits), medium_dir)

    rows = result.toPandas()
    points = rows[list(segment_types.SEGMENT_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centres = np.array(
        [points[rows.cluster_no == number].mean(axis=0) for number in range(4)]
    )
    nearest = np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)
    assert (nearest == rows.cluster_no).mean() >= 0.97
    assert mean_squared_error(points - centres[rows.cluster_no]) <= 0.5
    assert_rows_equal(
        segment_types.cluster_segments(result.drop("cluster_no").repartition(7)),
        collect_rows(result),
    )


def test_identical_segments_form_one_type(spark):
    schema = "nama_segment string, mean_speed double, speed_deviation double, exceeding_share double"
    types = segment_types.cluster_segments(
        make_df(spark, [(name, 70.1, 3.0, 0.0) for name in "ABC"], schema)
    )
    assert_rows_equal(types.select("cluster_no"), [(0,)] * 3)


def test_saving_a_model_adds_a_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, str(tmp_path))
    for intercept in range(11):
        LinearModel(float(intercept), {"speed": 0.5}).save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == LinearModel(10.0, {"speed": 0.5})
