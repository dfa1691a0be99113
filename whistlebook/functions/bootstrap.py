"""Exact bootstrap quantiles for the mean of an integer sample."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sums outside the computed range have a probability of about exp(-_TAIL_EXPONENT).
_TAIL_EXPONENT = 25.0

# Floating-point tolerance for a cumulative probability that falls just below a quantile level.
_ROUNDING_TOLERANCE = 1e-9


def bootstrap_quantiles(
    values: Column | str, counts: Column | str, levels: Sequence[float]
) -> Column:
    """Return quantiles of the mean of n draws with replacement from n integers, given as a histogram."""

    @F.arrow_udf("array<double>")
    def quantiles(values_batch: pa.Array, counts_batch: pa.Array) -> pa.Array:
        histograms = zip(
            map(np.array, values_batch.to_pylist()),
            map(np.array, counts_batch.to_pylist()),
        )
        return pa.array(
            [bootstrap_mean_quantiles(*histogram, levels) for histogram in histograms],
            pa.list_(pa.float64()),
        )

    return quantiles(values, counts)


def bootstrap_mean_quantiles(
    values: np.ndarray, counts: np.ndarray, levels: Sequence[float]
) -> np.ndarray:
    """Compute bootstrap quantiles of the mean for a single histogram.

    No random sampling is needed. The distribution of the resampled sum is the n-fold convolution of the histogram,
    which is computed exactly with an FFT. The FFT covers only the range of sums bounded by Bernstein's inequality,
    whose width grows as sqrt(n).
    """
    n, min_value = int(counts.sum()), values.min()
    offsets, probs = values - min_value, counts / n
    mean = probs @ offsets
    variance = probs @ (offsets - mean) ** 2
    half_width = (
        np.sqrt(2 * _TAIL_EXPONENT * n * variance) + _TAIL_EXPONENT * offsets.max()
    )
    lower = max(0, int(n * mean - half_width))
    upper = min(n * int(offsets.max()), int(n * mean + half_width))
    fft_size = 1 << (upper - lower + 1).bit_length()
    circular_pmf = np.fft.irfft(
        np.fft.rfft(np.bincount(offsets, probs), fft_size) ** n, fft_size
    )
    cdf = np.cumsum(np.roll(circular_pmf, -lower).clip(min=0))
    return (
        n * min_value
        + lower
        + np.searchsorted(cdf, np.array(levels) - _ROUNDING_TOLERANCE)
    ) / n
