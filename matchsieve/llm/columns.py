"""Column expressions for reading text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def whole_text(column: str) -> Column:
    """Cast `column` to string, replacing nulls with "" and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))
