"""Text cleaning for free-text contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace (spaces, tabs, newlines, no-break and
# ideographic spaces) plus the information separators U+001C..U+001F, which
# Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Cast to string, strip edge whitespace, and turn '' into NULL."""
    return F.nullif(strip_unicode(c.cast("string")), F.lit(""))
