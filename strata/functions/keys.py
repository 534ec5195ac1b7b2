"""Join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_key(c: Column | str) -> Column:
    """A text key on which null matches null and never matches a real value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v:"), c.cast("string")))
