"""Text cleaning as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the
# ASCII information separators 0x1C-0x1F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip`` does.

    Spark's ``trim`` only removes spaces; tabs and newlines must go as well.
    """
    return F.regexp_replace(col, _EDGE_SPACE, "")


def has_digit(col: Column) -> Column:
    """True when the text holds a decimal digit (NULL text gives False)."""
    return F.coalesce(col.rlike(r"[0-9]"), F.lit(False))
