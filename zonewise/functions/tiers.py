"""Route volume tiers that colour the chord chart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default tier bounds in trips per month: above HIGH is tier 1, LOW to HIGH tier 2.
HIGH_VOLUME = 40000
LOW_VOLUME = 20000


def volume_tier(trips: str | Column, high: int = HIGH_VOLUME, low: int = LOW_VOLUME) -> Column:
    """1 above ``high`` trips, 2 from ``low`` to ``high`` inclusive, else 3."""
    n = F.col(trips) if isinstance(trips, str) else trips
    return F.when(n > high, F.lit(1)).when(n >= low, F.lit(2)).otherwise(F.lit(3))
