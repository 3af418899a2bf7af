"""Join helpers that keep a broadcast behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

# Largest side, in rows, that is ever shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise ``df`` once and mark it for broadcast only if it is small.

    The side is written to the session's reliable checkpoint folder, so the
    count and the later join read the same rows without recomputing them.
    Above ``max_rows`` the side is returned unmarked and Spark shuffles it.
    """
    checkpoint_root(df.sparkSession)
    ready = df.checkpoint(eager=True)
    if ready.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(ready)
    return ready


def scalar(df: DataFrame, column: str):
    """The single value of a one-row, one-column aggregate."""
    rows = df.select(column).limit(2).collect()
    if len(rows) != 1:
        raise ValueError("expected exactly one row")
    return rows[0][0]
