"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_rows

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """doc row_key spans score label kept component_id words start ids size group slot chunk salt count
    rewritten fingerprint owner in_target a.b""".split()
# Simulate a large corpus, where no lookup table is small enough to broadcast.
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "Élan İstanbul 😀 a b nul\0byte ▁marker <s> <0x41> 12345"),
    (6, "  The same row,  twice. "),
    (6, "  The same row,  twice. "),
    (None, "A row without an id."),
    (None, None),
    (-(2**63), "The smallest id there is"),
    (2**63 - 1, random_text(0, 30_000)),
]


def make_corpus(
    spark: SparkSession, rows: Iterable[Row], clashing: bool = True
) -> DataFrame:
    """Build a corpus with ``doc_id`` and ``text``, plus :data:`CONFLICTING_COLUMN_NAMES` if ``clashing`` is true."""
    rows = list(rows)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    docs = spark.createDataFrame(pa.table(columns, ["doc_id", "text"]))
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing)
    )


def assert_corpus_equal(result: DataFrame, expected: Iterable[Row]) -> None:
    """Assert that the result has the expected rows and the extra columns from :func:`make_corpus` are unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(result, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected])


def assert_matches_statement(
    result: DataFrame, statement: str, data_dir: str, tables: Sequence[str]
) -> None:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))
