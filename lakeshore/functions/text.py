"""Text helpers: splitting, case, whitespace, list joins and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions import col_of


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def rstrip(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"(?U)\s+$", "")


def lstrip(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"(?U)^\s+", "")


def capitalize(c: Column | str) -> Column:
    """First character upper case, the rest lower case (not per word)."""
    c = col_of(c)
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), F.lower(c.substr(F.lit(2), F.length(c))))


def split_display_name(c: Column | str) -> tuple[Column, Column]:
    """'<offering> | <commitment>' to (offering right-stripped, commitment left-stripped or '')."""
    c = col_of(c)
    first = rstrip(F.split_part(c, F.lit("|"), F.lit(1)))
    second = lstrip(F.split_part(c, F.lit("|"), F.lit(2)))
    return first, second


def join_texts(arr: Column) -> Column:
    """Comma-join an array of text; null stays null, an empty array gives ''."""
    return F.array_join(arr, ",")


def join_names(arr: Column, field: str = "name") -> Column:
    """Comma-join the non-null, non-empty ``field`` of each struct; null stays null."""
    names = F.transform(F.filter(arr, lambda x: x[field].isNotNull() & (x[field] != "")), lambda x: x[field])
    return F.array_join(names, ",")


def mask_keep_last(c: Column | str, keep: int = 4) -> Column:
    """Star all but the last ``keep`` characters; values of ``keep`` characters or fewer pass unchanged."""
    c = col_of(c)
    n = F.length(c)
    masked = F.concat(F.repeat(F.lit("*"), n - keep), F.substring(c, -keep, keep))
    return F.when(n > keep, masked).otherwise(c)


def mask_assignments(c: Column | str) -> Column:
    """Replace all that follows an equals sign, up to white space, with '****' (for log-style text)."""
    return F.regexp_replace(col_of(c), r"=\S+", "=****")
