"""How to join wide rows with narrow ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that a broadcast may hold: some tens of megabytes.
MOST_ROWS = 1_000_000


def narrow_side(rows: DataFrame) -> DataFrame:
    """Checkpointed narrow rows, marked for a broadcast join if they are few.

    Texts then stay where they are.  With more rows Spark shuffles both sides;
    the result is the same.
    """
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= MOST_ROWS else rows
