"""Types of segments by how fast, how steady and how often congested they are."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.functions.traffic import THRESHOLD, exceeds, usable
from speedspan.operators.readings import each_once, filter_named_readings
from speedspan.operators.relation import only_listed
from speedspan.workspace import cut_lineage, persisted

SEGMENT_FEATURES = ("mean_speed", "speed_deviation", "exceeding_share")

_MIN_TASKS = 4
_SEGMENTS_PER_TASK = 1_000_000
# Digits beyond these depend on the order of summation, not on the segments.
_DECIMALS = 9


def compute_segment_features(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """The :data:`TRAITS` of each listed segment that has a usable speed."""
    return (
        each_once(
            filter_named_readings(readings.filter(usable())),
            "kec_saat_ini",
            exceeds(threshold).cast("int").alias("exceeds"),
        )
        .groupBy("nama_segment")
        .agg(
            F.avg("kec_saat_ini").alias("mean_speed"),
            F.stddev_pop("kec_saat_ini").alias("speed_deviation"),
            F.avg("exceeds").alias("exceeding_share"),
        )
        .transform(only_listed, relation)
    )


def cluster_segments(
    traits: DataFrame, clusters: int = 4, starts: int = 3
) -> DataFrame:
    """Add ``cluster_no`` from the best of several k-means runs on the standardised traits.

    Cluster 0 is the slowest type.
    """
    traits = cut_lineage(traits)
    segments, *moments = traits.agg(
        F.count("*"),
        *(F.array(F.avg(trait), F.stddev_pop(trait)) for trait in SEGMENT_FEATURES),
    ).first()
    if not segments:
        return traits.withColumn("cluster_no", F.lit(0))
    point = [
        _standardise(trait, *moment) for trait, moment in zip(SEGMENT_FEATURES, moments)
    ]

    # The seeding draws by position, so a fixed layout makes reruns agree on any cluster.
    points = (
        traits.repartition(
            max(_MIN_TASKS, segments // _SEGMENTS_PER_TASK), "nama_segment"
        )
        .sortWithinPartitions("nama_segment")
        .select(array_to_vector(F.array(*point)).alias("features"))
    )
    runs = _fit_k_means_runs(points, clusters, starts)
    best = min(
        runs, key=lambda run: round(run.summary.trainingCost / segments, _DECIMALS)
    )
    choices = (
        F.struct(
            _squared_distance(point, centre).alias("distance"),
            F.lit(number).alias("number"),
        )
        for number, centre in enumerate(
            sorted(centre.tolist() for centre in best.clusterCenters())
        )
    )
    return traits.withColumn("cluster_no", F.array_min(F.array(*choices))["number"])


def _fit_k_means_runs(
    points: DataFrame, clusters: int, starts: int
) -> list[KMeansModel]:
    """The runs go side by side, since each is a long chain of short jobs."""

    def run(seed: int) -> KMeansModel:
        return KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3).fit(points)

    in_thread = inheritable_thread_target(points.sparkSession)
    with persisted(points), ThreadPoolExecutor(starts) as pool:
        running = [pool.submit(in_thread(run), seed) for seed in range(starts)]
        return [future.result() for future in running]


def _standardise(trait: str, mean: float, deviation: float) -> Column:
    mean = round(mean, _DECIMALS)
    deviation = round(deviation, _DECIMALS)
    return (F.col(trait) - mean) / deviation if deviation else F.lit(0.0)


def _squared_distance(point: Sequence[Column], centre: Sequence[float]) -> Column:
    return sum(F.pow(value - coordinate, 2) for value, coordinate in zip(point, centre))
