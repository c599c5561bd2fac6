"""Pairwise segment analysis: co-occurring exceedances and lagged speed correlation between neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import THRESHOLD
from speedspan.operators.readings import find_exceeding_slots, slot_speeds
from speedspan.operators.relation import segment_section_pairs, downstream_pairs
from speedspan.scaling.joins import join_large, join_lookup
from speedspan.session import get_shuffle_partitions
from speedspan.workspace import cut_lineage

_SLOT_KEY = ("nama_ruas", "slot")


def find_co_exceedance_pairs(
    readings: DataFrame,
    relation: DataFrame,
    threshold: float = THRESHOLD,
    min_shared: int = 3,
    segments_per_task: int = 1000,
) -> DataFrame:
    """Find segment pairs within a section that both reach the threshold in at least ``min_shared`` slots.

    This is an exact set-overlap join with prefix filtering. Each segment holds out its ``min_shared - 1``
    most frequent slots and probes for candidates only with the rest, so a single slot in which a whole
    section exceeds generates no pairs by itself. Remaining hot slots are salted to spread them across tasks.

    In each pair, the segment whose held-out slots are more frequent is the probe side. Any of those slots
    that the candidate shares are also held out by the candidate, so they are counted without another join.
    """
    segment_slots = find_exceeding_slots(readings, threshold).join(
        segment_section_pairs(relation), "nama_segment"
    )
    segment_slots = cut_lineage(
        _mark_held_out_slots(cut_lineage(segment_slots), min_shared - 1)
    )
    segment_info = F.col("side")
    num_salts = F.ceil(F.col("crowd") / segments_per_task)
    probes = segment_slots.filter(~F.col("is_held")).select(
        *_SLOT_KEY,
        segment_info.alias("seeker"),
        F.pmod(F.xxhash64("side.segment"), num_salts).alias("share")
    )
    candidates = segment_slots.select(
        *_SLOT_KEY,
        segment_info.alias("partner"),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("share")
    )

    held_out_matches = (
        F.array_contains("partner.held", F.col("seeker.held")[i])
        for i in range(min_shared - 1)
    )
    a = F.least("seeker.segment", "partner.segment")
    b = F.greatest("seeker.segment", "partner.segment")
    pair_columns = {
        "segment_a": a["name"],
        "segment_b": b["name"],
        "slots_a": a["slots"],
        "slots_b": b["slots"],
    }
    shared_slots = F.col("shared_slots")
    # The join output is far larger than its input, so repartition explicitly to stop AQE coalescing small partitions.
    join_keys = [*_SLOT_KEY, "share"]
    return (
        join_large(
            candidates.repartition(
                get_shuffle_partitions(readings.sparkSession), *join_keys
            ),
            probes,
            join_keys,
        )
        .filter(F.col("seeker") < F.col("partner"))
        .withColumns(
            {
                **pair_columns,
                "held_by_both": sum(
                    (is_match.cast("int") for is_match in held_out_matches), F.lit(0)
                ),
            }
        )
        .groupBy("nama_ruas", *pair_columns)
        .agg((F.count("*") + F.max("held_by_both")).alias("shared_slots"))
        .filter(shared_slots >= min_shared)
        .withColumn(
            "overlap",
            shared_slots / (F.col("slots_a") + F.col("slots_b") - shared_slots),
        )
        .select(
            "nama_ruas",
            "segment_a",
            "segment_b",
            "shared_slots",
            "slots_a",
            "slots_b",
            "overlap",
        )
    )


def neighbour_lag_correlation(
    readings: DataFrame,
    relation: DataFrame,
    lag_slots: Sequence[int] = (0, 1, 2, 3),
    min_matches: int = 12,
) -> DataFrame:
    """Compute the Pearson correlation of each segment's speed with its downstream neighbour's lagged speed.

    The two series are joined on hourly buckets rather than slots, so each speed is shuffled once
    instead of once per lag and is compared with at most an hour of slots.
    """
    speeds = cut_lineage(slot_speeds(readings))
    slot = F.col("slot")
    hour_buckets = F.sequence(
        *(
            F.floor((slot + lag) / clock.SLOTS_PER_HOUR)
            for lag in (min(lag_slots), max(lag_slots))
        )
    )
    downstream_speeds = speeds.select(
        F.col("nama_segment").alias("downstream_segment"),
        F.explode(hour_buckets).alias("hour_no"),
        slot.alias("earlier_slot"),
        F.col("speed").alias("earlier_speed"),
    )
    lag = slot - F.col("earlier_slot")
    has_variance = (F.min("speed") < F.max("speed")) & (
        F.min("earlier_speed") < F.max("earlier_speed")
    )
    pearson = F.try_divide(
        F.covar_pop("speed", "earlier_speed"),
        F.stddev_pop("speed") * F.stddev_pop("earlier_speed"),
    )
    return (
        join_lookup(speeds, downstream_pairs(relation), ["nama_segment"])
        .withColumn("hour_no", F.floor(slot / clock.SLOTS_PER_HOUR))
        .transform(join_large, downstream_speeds, ["hour_no", "downstream_segment"])
        .filter(lag.isin(*lag_slots))
        .groupBy(
            "nama_segment",
            "downstream_segment",
            (lag * clock.SLOT_MINUTES).cast("int").alias("lag_minutes"),
        )
        .agg(
            F.count("*").alias("matched_slots"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter(F.col("matched_slots") >= min_matches)
    )


def _mark_held_out_slots(segment_slots: DataFrame, num_held_out: int) -> DataFrame:
    """Flag each segment's ``num_held_out`` most frequent slots and drop rows that cannot contribute to a pair.

    Adds ``crowd`` (the slot's frequency, i.e. the number of exceeding segments in that section and slot),
    ``is_held`` and ``side`` (a struct describing the segment). ``side`` values sort by the frequency of
    the segment's least frequent held-out slot, highest first.
    """
    slot_frequencies = (
        segment_slots.groupBy(*_SLOT_KEY)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    frequency_window = Window.partitionBy("nama_segment", "nama_ruas").orderBy(
        F.desc("crowd"), "slot"
    )
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_held = F.col("is_held")
    segment_info = F.struct(
        F.max(F.when(is_held, F.struct(-F.col("crowd"), "slot")))
        .over(unbounded_window)
        .alias("last_held"),
        F.struct(
            F.col("nama_segment").alias("name"),
            F.count("*").over(unbounded_window).alias("slots"),
        ).alias("segment"),
        F.collect_list(F.when(is_held, F.col("slot")))
        .over(unbounded_window)
        .alias("held"),
    )
    return (
        join_lookup(segment_slots, slot_frequencies, _SLOT_KEY, "left")
        .fillna({"crowd": 1})
        .withColumn("is_held", F.row_number().over(frequency_window) <= num_held_out)
        .select(*_SLOT_KEY, "crowd", "is_held", segment_info.alias("side"))
        .filter((F.col("crowd") > 1) & (F.col("side.segment.slots") > num_held_out))
    )
