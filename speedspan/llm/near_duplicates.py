"""Near-duplicate detection using a chosen-path similarity join on word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Documents
with identical shingle sets are deduplicated first. The rest are partitioned by independent trees:
each node selects a position in the MinHash sketch and routes documents by their token at that
position, so two documents collide with probability equal to their similarity. Small nodes, and nodes
too dense to benefit from further splitting, are compared pairwise, first by sketch and then on the
full shingle sets. The number of trees is derived from the target recall.

Two optimisations limit the cost of large groups. Each document is first compared with the pivots
(smallest ids) of its nodes, and documents already known to be connected are not compared again. All
comparisons also run in tiles of bounded size, so no task has to hold a large group or all its pairs.
"""

import functools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.llm import shingles
from speedspan.llm.corpus import doc_id, valid_text
from speedspan.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from speedspan.scaling.graphs import connected_components
from speedspan.scaling.joins import join_large, join_lookup
from speedspan.session import get_shuffle_partitions
from speedspan.workspace import cut_lineage, stored

# Number of tree levels traversed between shuffles. Nodes that are still large then branch into
# several paths, so the probability of separating a similar pair does not keep growing with depth.
TREE_LEVELS = 4
PATHS_PER_NODE = 5

_MAX_BLOCK_SHINGLES = 250_000
_MAX_TREES = 1000


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path similarity join.

    ``recall`` is the minimum probability, at any depth, of finding a pair exactly at the Jaccard
    ``threshold``; more similar pairs have higher recall. Each side of a tile holds ``leaf_size``
    sketches or ``block_size`` texts. These two settings bound the work per task without dropping pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 512
    block_size: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.leaf_size, self.block_size) < 1:
            raise ValueError("shingle_words, leaf_size and block_size must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens. This filter uses up to 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 100, "right"
            )
        )

    @property
    def levels(self) -> int:
        """Levels per round: :data:`TREE_LEVELS`, or fewer if a low threshold would make similar pairs rarely collide."""
        return max(
            [
                1,
                *(
                    levels
                    for levels in range(1, TREE_LEVELS + 1)
                    if PATHS_PER_NODE * self.threshold**levels >= 2
                ),
            ]
        )

    @property
    def trees(self) -> int:
        """Minimum number of trees that reaches the target recall, given that all trees share the same sketches."""
        agreement = np.arange(SKETCH_TOKENS + 1)
        collision_prob = (agreement / SKETCH_TOKENS) ** self.levels * (
            agreement >= self.min_agreement
        )
        survival_prob = np.ones(len(agreement))
        for _ in range(64):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** PATHS_PER_NODE
        agreement_pmf = self._agreement_chances()
        for num_trees in range(1, _MAX_TREES + 1):
            if (
                agreement_pmf @ (1 - collision_prob * survival_prob) ** num_trees
                <= 1 - self.recall
            ):
                return num_trees
        raise ValueError(
            f"{_MAX_TREES} trees do not reach a recall of {self.recall} at threshold {self.threshold}"
        )

    def _agreement_chances(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than the shingle width
    forms a single shingle; a text with no words matches nothing. Every match is verified on the full
    sets of 64-bit shingle hashes. Rows that share an id are treated as one document, which can match
    on any of its texts. A row with a null id matches nothing: it is kept, and its component is null.
    """
    texts = docs.select(doc_id(), valid_text())
    sketch_fn = functools.partial(shingles.sketch_documents, width=config.shingle_words)
    sketched = stored(texts.mapInArrow(sketch_fn, shingles.SKETCH_SCHEMA))
    eligible = sketched.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    with_pivots = join_lookup(
        eligible, _select_group_pivots(eligible, "digest"), ["digest"], "left"
    )
    is_duplicate = F.coalesce("pivot", "doc_id") != F.col("doc_id")
    sketches = with_pivots.filter(~is_duplicate).select(
        "doc_id", "n_shingles", "sketch"
    )
    edges = _find_similarity_edges(texts, sketches, config).union(
        with_pivots.filter(is_duplicate).select("doc_id", "pivot")
    )

    component = F.coalesce("label", "doc_id")
    return join_lookup(
        sketched.select("doc_id", "n_shingles"),
        _label_components(edges),
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by smallest text.

    Documents with no words and rows with a null id belong to no group and are retained.
    """
    duplicates = cut_lineage(
        find_near_duplicate_groups(docs, config)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    keyed_docs = docs.select(doc_id(), F.struct("*").alias("doc"))
    deduplicated = join_lookup(
        keyed_docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        first_doc = F.min_by(
            "doc", F.struct(valid_text("doc.text"), F.to_json("doc"))
        ).alias("doc")
        first_per_id = (
            join_lookup(keyed_docs, repeated_ids, ["doc_id"], "left_semi")
            .groupBy("doc_id")
            .agg(first_doc)
        )
        deduplicated = deduplicated.unionByName(first_per_id)
    return deduplicated.select("doc.*")


def _find_similarity_edges(
    texts: DataFrame, sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return edges ``a``, ``b`` that span the connected components of the sketched documents' similarity graph."""
    members = _expand_paths(
        sketches.withColumn("node", F.lit(0)), config.trees, config.levels
    ).select("node", "doc_id")
    members = cut_lineage(
        join_lookup(members, _select_group_pivots(members, "node"), ["node"]).distinct()
    )
    colliding_ids = members.select("doc_id").distinct()
    sketches = cut_lineage(
        join_lookup(sketches, colliding_ids, ["doc_id"], "left_semi").distinct()
    )

    pivots = cut_lineage(_select_candidate_pivots(members, sketches, config))
    labels = _label_components(
        _verify_candidates(texts, _build_pivot_tiles(pivots, config), config)
    )
    labelled_sketches = cut_lineage(
        _assign_labels_and_blocks(sketches, pivots, labels, config)
    )
    candidates = _repartition_by_tile(
        _build_leaf_tiles(members, labelled_sketches, config)
    ).mapInArrow(
        functools.partial(
            shingles.compare_sketches, min_agreement=config.min_agreement
        ),
        shingles.CANDIDATE_SCHEMA,
    )
    return _verify_candidates(texts, _build_block_tiles(candidates), config).union(
        labels
    )


def _select_group_pivots(df: DataFrame, key: str) -> DataFrame:
    """Return the keys shared by multiple documents, with each key's smallest document id as ``pivot``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return cut_lineage(id_ranges.filter(F.col("pivot") != F.col("last")).drop("last"))


def _label_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` (the smallest id in its component) for every non-root document."""
    return connected_components(edges).select(
        F.col("node").alias("doc_id"), F.col("root").alias("label")
    )


def _expand_paths(members: DataFrame, num_paths: int, num_levels: int) -> DataFrame:
    """Expand each ``node`` into ``num_paths`` paths. At each level, the node hash selects the token to split on."""
    members = members.withColumn(
        "path", F.explode(F.sequence(F.lit(1), F.lit(num_paths)))
    )
    members = members.withColumn("node", F.xxhash64("node", "path")).drop("path")
    position = F.pmod("node", F.lit(SKETCH_TOKENS)).cast("int")
    token = F.substring("sketch", position * TOKEN_BYTES + 1, TOKEN_BYTES)
    for _ in range(num_levels):
        members = members.withColumn("node", F.xxhash64("node", token))
    return members


def _select_candidate_pivots(
    members: DataFrame, sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Select the ``closest``, ``smallest`` and ``home`` pivots from among each document's nodes.

    ``closest`` is the most similar by sketch, ``smallest`` is the smallest likely match, and ``home``
    is the smallest that passes the sketch filter. Similar documents tend to share the same ``home``.
    """
    pairs = members.filter(F.col("doc_id") != F.col("pivot")).select("doc_id", "pivot")
    pivot_sketches = sketches.select(
        F.col("doc_id").alias("pivot"), F.col("sketch").alias("pivot_sketch")
    )
    pairs = join_lookup(
        join_large(pairs.distinct(), sketches, ["doc_id"]),
        pivot_sketches,
        ["pivot"],
        typical=pairs,
    )
    agreement = F.arrow_udf(shingles.agreeing_tokens, "int")("sketch", "pivot_sketch")

    def min_matching_pivot(min_tokens: float) -> Column:
        return F.min(F.when(F.col("agreement") >= min_tokens, F.col("pivot")))

    return (
        pairs.withColumn("agreement", agreement)
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.struct(-F.col("agreement"), "pivot"))["pivot"].alias("closest"),
            min_matching_pivot(config.threshold * SKETCH_TOKENS).alias("smallest"),
            min_matching_pivot(config.min_agreement).alias("home"),
        )
        .filter(F.col("home").isNotNull())
    )


def _build_pivot_tiles(pivots: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Build tiles that each compare a pivot with one block of its candidate documents."""
    pivot_col = F.explode(
        F.array_distinct(F.array_compact(F.array("closest", "smallest")))
    )
    candidates = _assign_blocks(
        pivots.select("doc_id", "n_shingles", pivot_col.alias("pivot")),
        ["pivot"],
        config.block_size,
    )
    sides = (
        F.struct(
            F.col(id_col).alias("doc_id"),
            F.lit(is_left).alias("left"),
            F.lit(not is_left).alias("right"),
        )
        for id_col, is_left in (("pivot", True), ("doc_id", False))
    )
    return candidates.select(F.col("block").alias("tile"), F.inline(F.array(*sides)))


def _assign_labels_and_blocks(
    sketches: DataFrame, pivots: DataFrame, labels: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Add each sketch's current component ``label`` and the ``block`` used for full-text comparison."""
    labelled_sketches = (
        join_large(sketches, pivots.select("doc_id", "home"), ["doc_id"], "left")
        .transform(join_large, labels, ["doc_id"], "left")
        .withColumn("linked", F.col("label").isNotNull())
        .withColumns({name: F.coalesce(name, "doc_id") for name in ("label", "home")})
    )
    return _assign_blocks(
        labelled_sketches, ["home", "linked"], config.block_size
    ).select("doc_id", "sketch", "label", "block")


def _assign_blocks(df: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Hash each key's documents into blocks, sized by both document count and shingle count."""
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_size, F.sum("n_shingles") / _MAX_BLOCK_SHINGLES)
    )
    large_groups = cut_lineage(
        df.groupBy(*keys).agg(num_blocks.alias("blocks")).filter(F.col("blocks") > 1)
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
    return join_lookup(df, large_groups, keys, "left").withColumn(
        "block", F.xxhash64(*keys, salt)
    )


def _build_leaf_tiles(
    members: DataFrame, labelled_sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Split nodes until each is resolved, small or dense, then build sketch tiles for the small and dense ones.

    Members without their node's most frequent label are *open*; a node with no open members is resolved.
    A node is dense if it retains so much of its parent that branching further would increase the row count.
    """
    members = join_large(
        members.drop("pivot"), labelled_sketches.select("doc_id", "label"), ["doc_id"]
    )
    members = members.withColumn("parent_size", F.lit(math.inf))
    is_leaf = (F.col("open") <= config.leaf_size) | (
        F.col("size") * PATHS_PER_NODE > F.col("parent_size")
    )
    leaves = []
    while True:
        members = cut_lineage(members)
        nodes = cut_lineage(_find_unresolved_nodes(members))
        members = join_lookup(members.select("node", "doc_id"), nodes, ["node"])
        leaves.append(members.filter(is_leaf))
        if nodes.filter(~is_leaf).isEmpty():
            break
        to_split = members.filter(~is_leaf).select(
            "node", "doc_id", F.col("size").cast("double").alias("parent_size")
        )
        members = _expand_paths(
            join_large(to_split, labelled_sketches, ["doc_id"]),
            PATHS_PER_NODE,
            config.levels,
        ).drop("sketch", "block")
    leaf_members = functools.reduce(DataFrame.unionByName, leaves)
    return _split_into_tiles(
        join_large(leaf_members, labelled_sketches, ["doc_id"]), config.leaf_size
    )


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("node", "label")
        .agg(F.count("*").alias("count"), F.max("parent_size").alias("parent_size"))
        .groupBy("node")
        .agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("open"),
            F.max_by("label", "count").alias("main_label"),
            F.max("parent_size").alias("parent_size"),
        )
        .filter(F.col("open") > 0)
    )


def _split_into_tiles(members: DataFrame, strip_size: int) -> DataFrame:
    """Hash each node's members into strips, numbering open strips first, and pair each open strip with every strip."""
    fits_one_tile = F.col("size") <= strip_size
    is_open = fits_one_tile | (F.col("label") != F.col("main_label"))
    num_open_strips = F.ceil(F.col("open") / strip_size)
    num_main_strips = F.when(fits_one_tile, 0).otherwise(
        F.ceil((F.col("size") - F.col("open")) / strip_size)
    )
    member_hash = F.xxhash64("node", "doc_id")
    strip = F.when(is_open, F.pmod(member_hash, num_open_strips)).otherwise(
        num_open_strips + F.pmod(member_hash, num_main_strips)
    )
    paired_strips = F.sequence(
        F.lit(0), num_open_strips + F.when(is_open, num_main_strips).otherwise(0) - 1
    )
    members = members.select(
        "*", strip.alias("strip"), F.explode(paired_strips).alias("other")
    )
    return members.select(
        "doc_id",
        "sketch",
        "label",
        "block",
        *_build_tile_columns("strip", "other", "node"),
    )


def _build_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks, containing only documents with a candidate match in the other block."""
    candidate_blocks = F.array_distinct(F.flatten(F.collect_set("other_blocks")))
    return (
        candidates.groupBy("doc_id", "block")
        .agg(F.explode(candidate_blocks).alias("other_block"))
        .select("doc_id", *_build_tile_columns("block", "other_block"))
    )


def _build_tile_columns(own_col: str, other_col: str, *group_cols: str) -> list[Column]:
    return [
        F.xxhash64(
            *group_cols, F.least(own_col, other_col), F.greatest(own_col, other_col)
        ).alias("tile"),
        (F.col(own_col) <= F.col(other_col)).alias("left"),
        (F.col(own_col) >= F.col(other_col)).alias("right"),
    ]


def _verify_candidates(
    texts: DataFrame, tiles: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and return edges ``a``, ``b`` connecting similar documents."""
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    compare_fn = functools.partial(
        shingles.compare_texts, width=config.shingle_words, threshold=threshold
    )
    tiled_texts = join_lookup(texts, cut_lineage(tiles.distinct()), ["doc_id"])
    return _repartition_by_tile(tiled_texts).mapInArrow(
        compare_fn, shingles.EDGE_SCHEMA
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile")
