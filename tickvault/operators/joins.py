"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is small.

    ``small`` is counted first (one cheap job). Within the bound it is
    broadcast and ``big`` is never shuffled; beyond it the join stays a
    shuffle join that adaptive execution may still re-plan.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
