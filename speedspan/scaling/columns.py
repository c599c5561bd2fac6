"""Column expressions that help Catalyst choose a cheaper query plan."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    multiplies the cost of parsing. Filters on a generator's output are not pushed down, while
    predicate pushdown on the other columns and column pruning still reach the scan.
    """
    computed = F.struct(*(expr.alias(name) for name, expr in columns.items())).alias(
        "computed"
    )
    return (
        df.select("*", computed)
        .select("*", F.inline(F.array("computed")))
        .drop("computed")
    )


def time_id_sort_key(time_col: str) -> Column:
    """Build a numeric sort key that orders rows by time (in seconds or slots), then by ``reading_id``.

    As the ordering of ``min_by`` or ``max_by`` it allows a hash aggregate, whereas a struct forces a sort aggregate.
    """
    return F.col(time_col).cast("decimal(12)") * F.lit(Decimal(2**64)) + F.col(
        "reading_id"
    )
