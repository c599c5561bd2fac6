"""Finding credentials in a corpus and judging them by who holds them, with built-in functions only.

Patterns propose candidates. The hash of each candidate is then counted over the whole corpus by
distinct repositories and distinct owners: a value that unrelated owners share was copied from
documentation, while one that a single owner holds, and that looks random, is likely to be live.
Only hashes and positions leave the task that reads the text; the values themselves never do.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedspan.llm.corpus import (
    extract_text_outside_spans,
    doc_id,
    merge_spans,
    once,
    rewrite_texts,
    row_key,
    valid_text,
)
from speedspan.scaling.joins import join_lookup, join_salted
from speedspan.workspace import cut_lineage

MASK = "[SECRET]"

# The verdicts on a value.
EXAMPLE = "example"  # copied widely
PLACEHOLDER = (
    "placeholder"  # not copied widely, but too regular to be a generated secret
)
SHARED = "shared"  # looks live, and a few owners hold it
LIVE = "live"  # looks live, and one owner holds it


@dataclass(frozen=True)
class Detector:
    """Takes the leftmost, non-overlapping matches of a Java ``pattern`` that ends with the value, its ``group``.

    Values under ``min_length`` characters are dropped. Those of a ``certain`` detector are always
    reported; others only if they are judged live and overlap no certain one.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    Detector("hex", r"[0-9a-f]{32,}", certain=True),
    Detector("url", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", group=1, min_length=8),
    Detector("opaque", r"[A-Za-z0-9+_-]{24,}+=?=?"),
)

# What people write into a value to show that it is not real.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx|123456"
)


@dataclass(frozen=True)
class OwnershipRule:
    """A value is an example if it has ``example_owners`` owners, or several and ``example_repositories`` repositories.

    It looks live if it has letters, digits, at least ``min_entropy`` bits a character, and no placeholder word.
    """

    example_owners: int = 3
    example_repositories: int = 10
    min_entropy: float = 3.0


def find_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    detectors: Sequence[Detector] = DETECTORS,
    rule: OwnershipRule = OwnershipRule(),
) -> DataFrame:
    """A row per finding: ``doc_id``, ``kind``, ``start``, ``end``, ``secret_hash``, its spread and a ``verdict``.

    Positions are code points from 0, the end excluded. ``owner`` and ``repository`` are expressions
    over the documents' columns; all rows where one is null count as one owner or repository. Rows with
    equal ids, null or not, and equal texts have their findings listed once. Empty texts have none.
    """
    return _classify_findings(
        _scan_matches(docs, owner, repository, detectors, rule), rule
    ).drop("row_key", "match_start")


def find_secrets_by_document(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    detectors: Sequence[Detector] = DETECTORS,
    rule: OwnershipRule = OwnershipRule(),
    whole_matches: Sequence[str] = (),
) -> DataFrame:
    """For each row, repeated or without an id as it may be: ``doc_id`` and the ``findings`` in its own text.

    Each has the ``kind``, ``start``, ``end`` and ``verdict`` of :func:`find_secrets`. They are sorted by
    their start, and then as the detectors are. Those of the kinds in ``whole_matches`` span all that their
    pattern matched, such as an assignment from its name on, instead of the value alone. The texts are read once.
    """
    scanned = _scan_matches(docs, owner, repository, detectors, rule, with_clean=True)
    rank = F.array_position(
        F.lit([detector.kind for detector in detectors]), F.col("kind")
    )
    in_order = F.struct(
        "start", rank, F.struct("kind", "start", "end", "verdict").alias("finding")
    )
    listed = F.sort_array(F.collect_list(in_order))["finding"].alias("findings")
    start = F.when(
        F.col("kind").isin(list(whole_matches)), F.col("match_start")
    ).otherwise(F.col("start"))
    found = (
        _classify_findings(scanned, rule)
        .withColumn("start", start)
        .groupBy("row_key")
        .agg(listed)
    )
    rows = join_salted(
        scanned.filter("opening").select("row_key", "doc_id"),
        found,
        ["row_key"],
        "left",
    )
    return rows.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def redact_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    detectors: Sequence[Detector] = DETECTORS,
    rule: OwnershipRule = OwnershipRule(),
    spare: Sequence[str] = (),
) -> DataFrame:
    """Every row of the corpus, with :data:`MASK` in place of each finding whose verdict is not in ``spare``."""

    def masked(text: Column, spans: Column) -> Column:
        return F.array_join(extract_text_outside_spans(F.split(text, ""), spans), MASK)

    edits = (
        _classify_findings(
            _scan_matches(docs, owner, repository, detectors, rule), rule
        )
        .filter(~F.col("verdict").isin(list(spare)))
        .groupBy("row_key")
        .agg(merge_spans(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    return rewrite_texts(docs, cut_lineage(edits), masked)


def _classify_findings(scanned: DataFrame, rule: OwnershipRule) -> DataFrame:
    matches = scanned.filter(F.col("kind").isNotNull()).drop("opening")
    spread = cut_lineage(
        _compute_ownership_stats(matches).filter(F.col("n_repositories") > 1)
    )
    counted = join_lookup(
        _add_match_positions(matches), spread, ["secret_hash"], "left", typical=matches
    )
    counted = counted.fillna({"n_repositories": 1, "n_owners": 1})

    owners = F.col("n_owners")
    repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (owners >= rule.example_owners)
            | (owners > 1) & (repositories >= rule.example_repositories),
            EXAMPLE,
        )
        .when(~F.col("looks_live"), PLACEHOLDER)
        .when(owners > 1, SHARED)
        .otherwise(LIVE)
    )
    position = ("match_start", "start", "end")
    return (
        counted.withColumn("verdict", verdict)
        .filter(
            F.col("certain") | (F.col("verdict") == LIVE) & ~F.col("overlaps_certain")
        )
        .select(
            "row_key",
            "doc_id",
            "kind",
            *position,
            "secret_hash",
            "n_repositories",
            "n_owners",
            "verdict"
        )
    )


def _scan_matches(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    detectors: Sequence[Detector],
    rule: OwnershipRule,
    with_clean: bool = False,
) -> DataFrame:
    """Every match, numbered per detector. One whose value is too short has no hash, but still takes up room.

    The first of each document is its ``opening``; ``with_clean`` adds one without a kind where there is no match.
    """
    texts = docs.select(
        row_key(),
        doc_id(),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        valid_text(),
    )
    unnest = F.posexplode_outer if with_clean else F.posexplode
    matches = F.concat(
        *(_extract_matches(F.col("text"), detector) for detector in detectors)
    )
    found = texts.select("*", unnest(matches).alias("place", "match"))
    found = found.select(
        *texts.columns, "match.*", (F.zeroifnull("place") == 0).alias("opening")
    )
    value = F.col("value")
    looks_live = (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (_shannon_entropy(value) >= rule.min_entropy)
    )
    described = {
        "length": F.length(value),
        "secret_hash": F.sha2(value, 256),
        "looks_live": looks_live,
    }
    return cut_lineage(found.withColumns(described).drop("text", "value"))


def _extract_matches(text: Column, detector: Detector) -> Column:
    """No built-in function gives the positions of all matches, so each says by how much it ``advances`` on the last."""
    pattern = F.lit(detector.pattern)

    def described(part: Column, number: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.certain).alias("certain"),
            number.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advances"),
            F.length(part["match"]).alias("match_length"),
            F.when(F.length(part["value"]) >= detector.min_length, part["value"]).alias(
                "value"
            ),
        )

    def all_described(matches: Column) -> Column:
        values = (
            F.regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else matches
        )
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        parts = F.arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(parts, described)).otherwise(
            F.array()
        )

    return once(F.regexp_extract_all(text, pattern, 0), all_described)


def _shannon_entropy(value: Column) -> Column:
    """Shannon's entropy of the characters, in bits each."""

    def add(total: Column, character: Column) -> Column:
        share = 1 - F.length(F.replace(value, character)) / F.length(value)
        return total - share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add)


def _compute_ownership_stats(matches: DataFrame) -> DataFrame:
    """Each step combines before it shuffles and has a finer key than the next, so no value is hot."""
    return (
        matches.filter(F.col("secret_hash").isNotNull())
        .select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def _add_match_positions(matches: DataFrame) -> DataFrame:
    """The candidates with their positions and ``overlaps_certain``. The windows span one document each."""
    of_document = matches.drop("owner", "repository").distinct().repartition("row_key")
    end = (
        F.sum("advances")
        .over(Window.partitionBy("row_key", "kind").orderBy("number"))
        .cast("int")
    )
    placed = of_document.withColumn("end", end).filter(F.col("secret_hash").isNotNull())
    placed = placed.withColumn("start", F.col("end") - F.col("length"))
    placed = placed.withColumn("match_start", F.col("end") - F.col("match_length"))

    document = Window.partitionBy("row_key")
    covered_until = F.max(F.when(F.col("certain"), F.col("end"))).over(
        document.orderBy("start")
    )
    next_certain = F.min(F.when(F.col("certain"), F.col("start"))).over(
        document.orderBy(F.desc("start"))
    )
    overlaps = (covered_until > F.col("start")) | (next_certain < F.col("end"))
    return placed.withColumn("overlaps_certain", F.coalesce(overlaps, F.lit(False)))
