import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from speedspan.llm.corpus import read_table
from speedspan.llm.sharding import assign_shards, write_shards
from tests.builders import configured
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    NO_BROADCAST_CONFIG,
    EDGE_CASE_ROWS,
    assert_corpus_equal,
    make_corpus,
)


def checked_shard_sizes(manifest) -> Counter:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in manifest:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_partitions_square_grid_into_quadrants(spark):
    docs = make_corpus(spark, [(doc_id, f"{doc_id:04}") for doc_id in range(64)])
    manifest = assign_shards(
        docs,
        [F.expr("doc_id div 8"), F.expr("doc_id % 8 * 1000")],
        target_bytes=16 * 20,
    )
    assert_rows_equal(
        manifest.select("doc_id", "shard"),
        [(n, 2 * (n // 8 >= 4) + (n % 8 >= 4)) for n in range(64)],
    )


def test_median_is_weighted_by_bytes(spark):
    docs = make_corpus(
        spark, [(0, "x" * 84), *((doc_id, f"{doc_id:04}") for doc_id in range(1, 11))]
    )
    manifest = assign_shards(docs, [F.col("doc_id")], shards=3)
    assert_rows_equal(
        manifest.select("doc_id", "shard"),
        [(doc_id, (doc_id + 4) // 5) for doc_id in range(11)],
    )


def test_splits_skewed_values_and_texts_but_not_small_groups(spark):
    rows = [
        (doc_id, "hot text" if doc_id < 1000 else f"text {doc_id // 2}")
        for doc_id in range(3000)
    ]
    docs = make_corpus(spark, rows)
    dimensions = [F.when(F.col("doc_id") % 5 > 0, "hot source"), F.lit(1)]
    manifest = assign_shards(docs, dimensions, shards=5).collect()
    sizes = checked_shard_sizes(manifest)
    assert (
        sorted(sizes) == list(range(5))
        and max(sizes.values()) - min(sizes.values()) <= 100
    )
    assert (
        len({(row.doc_id // 2, row.shard) for row in manifest if row.doc_id >= 1000})
        == 1000
    )
    with configured(spark, NO_BROADCAST_CONFIG):
        assert_rows_equal(
            assign_shards(docs.repartition(7), dimensions, shards=5), manifest
        )


def test_assigns_shards_for_edge_case_rows_and_coordinates(spark):
    coordinate = F.expr(
        "get(array(double('nan'), double('-inf'), NULL, 1.7e308d, -1.7e308d), int(doc_id % 7))"
    )
    manifest = assign_shards(
        make_corpus(spark, EDGE_CASE_ROWS), [coordinate, F.col("text")], shards=16
    ).collect()
    assert set(checked_shard_sizes(manifest)) < set(range(16))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(row[:3] for row in manifest) == Counter(
        (i, len(text) + 16, zlib.crc32(text)) for i, text in texts
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = make_corpus(spark, EDGE_CASE_ROWS).withColumn("shard", F.lit(9))
    write_shards(docs, f"{tmp_path}/shards", [F.length("text")], shards=2)
    assert sorted(path.parent.name for path in tmp_path.glob("shards/*/*.parquet")) == [
        "shard=0",
        "shard=1",
    ]
    assert_corpus_equal(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard"), EDGE_CASE_ROWS
    )


def test_empty_corpus_returns_empty_manifest_and_zero_shards_raises(spark):
    assert (
        assign_shards(make_corpus(spark, []), [F.col("doc_id")], shards=4).count() == 0
    )
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(make_corpus(spark, []), [F.col("doc_id")], shards=0)
