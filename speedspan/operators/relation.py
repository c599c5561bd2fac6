"""The relation, a manually maintained mapping of segments to road sections, and its revision files.

The relation grows with the road network, so no join here assumes that it is small. Its names are
matched exactly as listed; only the segment names in readings are trimmed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions.text import is_padded, serial_number
from speedspan.scaling.joins import join_lookup
from speedspan.sources.delimited import RELATION_FILE, parse_lines


def normalize_relation(relation: DataFrame) -> DataFrame:
    """Rename ``nama_segmen`` to ``nama_segment`` to match the readings schema."""
    return relation.withColumnRenamed("nama_segmen", "nama_segment")


def distinct_segment_names(relation: DataFrame) -> DataFrame:
    """Return the distinct ``nama_segment`` values in the relation."""
    return _distinct_non_null(relation, "nama_segment")


def only_listed(summaries: DataFrame, relation: DataFrame) -> DataFrame:
    """Filter per-segment summaries to the segments listed in the relation."""
    return summaries.join(distinct_segment_names(relation), "nama_segment", "left_semi")


def segment_section_pairs(relation: DataFrame) -> DataFrame:
    """Return the distinct (segment, section) pairs."""
    return _distinct_non_null(relation, "nama_segment", "nama_ruas")


def segment_positions(relation: DataFrame) -> DataFrame:
    """Return each segment's distinct positions: its section and sequence number, which increases downstream."""
    return _distinct_non_null(relation, "nama_segment", "nama_ruas", "nomor")


def downstream_pairs(relation: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``nama_segment`` and the next-numbered ``downstream_segment`` in its section."""
    positions = segment_positions(relation)
    downstream = positions.select(
        F.col("nama_segment").alias("downstream_segment"),
        "nama_ruas",
        F.try_subtract("nomor", F.lit(1)).alias("nomor"),
    )
    return (
        positions.join(downstream, ["nama_ruas", "nomor"])
        .select("nama_segment", "downstream_segment")
        .distinct()
    )


def adjacent_segments(relation: DataFrame) -> DataFrame:
    """Return one row per ``nama_segment`` and ``neighbour`` in either direction, with an ``is_downstream`` flag."""
    upstream = F.col("nama_segment")
    downstream = F.col("downstream_segment")
    bidirectional_edges = F.stack(
        F.lit(2), upstream, downstream, F.lit(True), downstream, upstream, F.lit(False)
    )
    return downstream_pairs(relation).select(
        bidirectional_edges.alias("nama_segment", "neighbour", "is_downstream")
    )


def parse_relation_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line of the relation files into its three raw string fields."""
    return parse_lines(lines, RELATION_FILE).select("file_name", *RELATION_FILE.columns)


def parse_revision_entries(lines: DataFrame) -> DataFrame:
    """Parse revision file lines, dropping entries without a segment or section name."""
    return (
        parse_lines(lines, RELATION_FILE)
        .dropna(subset=["nama_segmen", "nama_ruas"])
        .withColumn("nomor", serial_number("nomor"))
    )


def get_latest_revisions(lines: DataFrame) -> DataFrame:
    """Return the latest entry per segment by ``revision``: issue date, then file name, then line number."""
    revision = F.struct("issued_on", "file_name", "line_no").alias("revision")
    return (
        parse_revision_entries(lines)
        .groupBy("nama_segmen")
        .agg(F.max(F.struct(revision, "nomor", "nama_ruas")).alias("latest"))
        .select("latest.nomor", "nama_segmen", "latest.nama_ruas", "latest.revision")
    )


def daily_section_assignments(lines: DataFrame) -> DataFrame:
    """Return the section from the last entry for each segment and issue date."""
    return (
        parse_revision_entries(lines)
        .groupBy("nama_segmen", "issued_on")
        .agg(F.max_by("nama_ruas", F.struct("file_name", "line_no")).alias("nama_ruas"))
    )


def build_section_history(lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each segment's section; ``valid_to`` is exclusive.

    An entry that repeats the current section does not open a new version, and absence from a file
    does not close one. Window partitions hold at most one row per segment and calendar day.
    """
    history_window = Window.partitionBy("nama_segmen").orderBy("issued_on")
    return (
        daily_section_assignments(lines)
        .withColumn(
            "unchanged",
            F.equal_null("nama_ruas", F.lag("nama_ruas").over(history_window)),
        )
        .filter(~F.col("unchanged"))
        .select(
            "nama_segmen",
            F.col("issued_on").alias("valid_from"),
            F.lead("issued_on").over(history_window).alias("valid_to"),
            "nama_ruas",
            F.row_number().over(history_window).alias("version_no"),
        )
    )


def find_conflicts(relation: DataFrame) -> DataFrame:
    """Find the distinct relation rows that would drop or duplicate readings in a join, and flag the reasons."""

    def flag_ambiguous_keys(
        df: DataFrame, key_column: str, value_column: str, flag_column: str
    ) -> DataFrame:
        ambiguous_keys = (
            relation.groupBy(key_column)
            .agg((F.min(value_column) != F.max(value_column)).alias(flag_column))
            .filter(F.col(flag_column))
        )
        return join_lookup(df, ambiguous_keys, [key_column], "left")

    fields = ("nomor", "nama_segmen", "nama_ruas")
    flags = {
        "missing_field": F.isnull("nomor")
        | F.isnull("nama_segmen")
        | F.isnull("nama_ruas"),
        "padded_name": is_padded("nama_segmen"),
        "several_sections": F.isnotnull("split"),
        "shared_number": F.isnotnull("shared"),
    }
    return (
        relation.groupBy(*fields)
        .agg(F.count("*").alias("copies"))
        .transform(flag_ambiguous_keys, "nama_segmen", "nama_ruas", "split")
        .transform(flag_ambiguous_keys, "nomor", "nama_segmen", "shared")
        .withColumns(flags)
        .filter((F.col("copies") > 1) | F.greatest(*flags))
        .select(*fields, "copies", *flags)
    )


def _distinct_non_null(relation: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of the given columns, dropping rows with any null."""
    return normalize_relation(relation).select(*columns).dropna().distinct()
