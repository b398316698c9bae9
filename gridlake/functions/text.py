"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, initcap, lit, lower, nullif, regexp_replace


def title_case(text: Column) -> Column:
    """Capitalize each space-separated word and lowercase the other characters, without trimming."""
    return initcap(text)


def full_name(name: Column) -> Column:
    """Join the non-null parts of a name struct in title case; empty string if both are null."""
    return title_case(concat_ws(" ", name["givenName"], name["familyName"]))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def normalize_for_matching(text: Column) -> Column:
    """Lowercase a string and remove all whitespace, returning null if the result is empty."""
    return nullif(lower(regexp_replace(text, r"(?U)\s+", "")), lit(""))
