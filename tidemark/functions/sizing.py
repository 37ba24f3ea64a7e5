"""Size-checked broadcast.

A side is broadcast only after it has been computed and found to hold at most
``max_rows`` rows.  The rows fetched for the check become the broadcast relation
itself (a broadcast ships the side through the driver in any case), so the side
is computed once.  Beyond the bound the plain frame is returned and Spark plans
a shuffle join, with AQE's skew-join splitting as the safety net.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast: per-batch and per-commit frames hold one small row
# per batch or commit, far below this.
DEFAULT_BROADCAST_ROWS = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
