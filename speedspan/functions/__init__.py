"""Row-level ``Column`` expressions that use only Spark built-in functions.

As in ``pyspark.sql.functions``, they accept either a column or a column name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
