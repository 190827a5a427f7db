"""Confidence intervals for group means, by the exact distribution of bootstrap means.

A bootstrap resample draws as many values as a group has, with replacement. For whole numbers the
chance of every possible sum of a resample can be computed instead of drawn: it is the n-fold
convolution of the group's histogram, which a Fourier transform turns into a power. So the
interval has no sampling noise of its own, and a rerun agrees.

Only histograms are shuffled. One has as many rows as the group has different values, however many
rows the group has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SUMS = 1 << 20


def bootstrap_interval(values: np.ndarray, counts: np.ndarray, level: float = 0.95) -> tuple[float, float]:
    """Ends of the central ``level`` interval of the mean of a resample, from a histogram of whole numbers.

    Sums are told apart over the whole range they can take, or over 24 standard deviations if that is
    less. Where even those are over ``MOST_SUMS`` (some hundred thousand rows in a group), the normal
    distribution with a correction for skewness is used, which by then agrees to many digits.
    """
    n, low = int(counts.sum()), int(values.min())
    share, steps = counts / n, (values - low).astype(np.int64)
    mean = float((share * values).sum())
    if len(values) == 1:
        return mean, mean
    spread = float(np.sqrt((share * (values - mean) ** 2).sum()))
    width = int(min(n * int(steps.max()) + 1, 24 * spread * np.sqrt(n) + 2 * int(steps.max()) + 2))
    tail = (1 - level) / 2
    if width > MOST_SUMS:
        skew = float((share * (values - mean) ** 3).sum()) / spread**3 / np.sqrt(n)
        z = float(_normal_quantile(tail))
        ends = (x + skew * (x * x - 1) / 6 for x in (z, -z))
        return tuple(mean + spread / np.sqrt(n) * x for x in ends)
    size = 1 << (width - 1).bit_length()
    histogram = np.bincount(steps % size, share, size)
    chances = np.fft.irfft(np.fft.rfft(histogram) ** n, size)
    # Sums are known up to multiples of ``size``: the window around the mean tells which is meant.
    middle = round(n * (mean - low))
    first = max(0, middle - size // 2)
    sums = np.arange(first, first + size)
    below = np.cumsum(np.maximum(chances[sums % size], 0))
    ends = np.searchsorted(below / below[-1], [tail, 1 - tail])
    found = sums[np.minimum(ends, size - 1)] / n + low
    return min(float(found[0]), mean), max(float(found[1]), mean)


def _normal_quantile(p: float) -> float:
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


def mean_intervals(rows: DataFrame, keys: Sequence[str], value: str, level: float = 0.95) -> DataFrame:
    """For each group: keys, n, mean, low and high of the whole-number column ``value``; NULLs are left out."""
    histogram = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("value"))
    histogram = histogram.agg(F.count(F.lit(1)).alias("n"))
    types = {f.name: f.dataType.simpleString() for f in rows.select(*keys).schema}
    schema = ", ".join([*(f"`{k}` {t}" for k, t in types.items()), "n long, mean double, low double, high double"])

    def one(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values, counts = group["value"].to_numpy(), group["n"].to_numpy()
        n = int(counts.sum())
        low, high = bootstrap_interval(values, counts, level)
        mean = int((values * counts).sum()) / n
        return pd.DataFrame([[*key, n, mean, min(low, mean), max(high, mean)]], columns=[*keys, "n", "mean", "low", "high"])

    return histogram.groupBy(*keys).applyInPandas(one, schema)
