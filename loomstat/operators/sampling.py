"""Sampling with replacement that is reproducible from a seed, independent of partitioning.

Each row draws its Poisson repeat count by inverse transform from a uniform number derived
from ``xxhash64(seed, key)``, so the same seed and input give the same output on any layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MOST_REPEATS = 500  # beyond about 700 the probability of no repeat is too small for a double


def _poisson_cdf(mean: float, eps: float = 1e-17) -> list[float]:
    cdf, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        cdf.append(min(total, 1.0))
        k += 1
        term *= mean / k
        if 1.0 - total < eps and k > mean:
            break
        if k > mean + 40 * math.sqrt(mean) + 50:
            break
    return cdf


def poisson_sample(df: DataFrame, key: Sequence[str], fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """Repeat every row k ~ Poisson(fraction) times (0 drops it)."""
    if fraction < 0:
        raise ValueError("fraction must be non-negative")
    if fraction > MOST_REPEATS:
        raise ValueError(f"fraction must be at most {MOST_REPEATS}")
    if fraction == 0:
        return df.limit(0)
    cdf = _poisson_cdf(fraction)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    thresholds = F.array(*[F.lit(c) for c in cdf])
    k = F.size(F.filter(thresholds, lambda c: c <= u))
    cols = df.columns
    return (df.withColumn("_k", k).where(F.col("_k") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k"))))
            .select(*cols))
