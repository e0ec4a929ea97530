"""String trimming and truncation."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, length, lit, nullif, substring, when

# All Unicode whitespace characters (the highest is U+3000). Spark's `trim` only strips U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

ELLIPSIS = "..."


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITESPACE)), lit(""))


def truncate_text(text: Column, limit: int) -> Column:
    """Truncate text to at most `limit` code points, ending with an ellipsis if truncated."""
    truncated = concat(substring(text, 1, limit - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(text) > limit, truncated).otherwise(text)
