"""Column helpers of the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it.

    Functions over arrays compute whatever their lambda mentions again for every
    element; this keeps costly values out of them.
    """
    return F.transform(F.array(value), body)[0]
