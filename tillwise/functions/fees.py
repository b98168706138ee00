"""Distance-based delivery fees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fee tiers as (greatest distance in km, fee): up to 15 km costs 50, up to 30 km costs 100.
DEFAULT_FEE_TIERS: tuple[tuple[int, int], ...] = ((15, 50), (30, 100))


def delivery_fee(distance_km: Column | str, tiers: Sequence[tuple[int, int]] = DEFAULT_FEE_TIERS) -> Column:
    """Fee of the first tier whose limit is at least ``distance_km``.

    Beyond the last tier, or for an unknown (NULL) distance, the result is NULL, meaning no delivery,
    which is different from a free one. Negative distances fall in the first tier.
    """
    distance = F.col(distance_km) if isinstance(distance_km, str) else distance_km
    ordered = sorted(tiers)
    fee = F.when(distance <= F.lit(ordered[0][0]), F.lit(ordered[0][1]).cast("bigint"))
    for limit, amount in ordered[1:]:
        fee = fee.when(distance <= F.lit(limit), F.lit(amount).cast("bigint"))
    return fee
