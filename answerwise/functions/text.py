"""Tag text rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, numerals of any kind or
# underscores; anything else (white space, punctuation) only separates.  Runs
# of one character, such as the tag "7", are not tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(tags: str | Column = "tags", pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased tokens in order of occurrence, repeats kept; null tags give []."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(pattern), 0)
