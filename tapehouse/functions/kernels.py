"""NumPy kernels for computations that have no Spark built-in. Each processes one bounded batch."""

import sys

import numpy as np
from pyspark import cloudpickle

# A variance this small relative to the sum of squares is floating-point noise.
_FLAT_SERIES_TOLERANCE = 1e-14


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def exponential_moving_average(
    values: np.ndarray, lengths: np.ndarray, span: int
) -> np.ndarray:
    """Compute exponential moving averages of concatenated series, vectorized across the series."""
    alpha = 2 / (span + 1)
    offsets = np.cumsum(lengths) - lengths
    averages = values.copy()
    for step in range(1, lengths.max(initial=0)):
        idx = offsets[lengths > step] + step
        averages[idx] = averages[idx - 1] + alpha * (values[idx] - averages[idx - 1])
    return averages


def pairwise_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the pairwise-complete Pearson correlation of each left row with each right row.

    NaN marks a missing value. Returns the overlap sizes and the correlations, which are NaN where
    either row is constant on the overlap. Inputs with no missing values need one full matrix
    multiplication instead of six.
    """

    def build_valid_mask(values: np.ndarray) -> np.ndarray:
        is_valid = np.isfinite(values)
        return (is_valid[:1] if is_valid.all() else is_valid).astype(float)

    mask_x = build_valid_mask(left)
    mask_y = build_valid_mask(right).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    overlap = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y

    def compute_scaled_variance(
        sums: np.ndarray, sum_squares: np.ndarray
    ) -> np.ndarray:
        sum_squares *= overlap
        variance = sum_squares - sums * sums
        variance[variance <= _FLAT_SERIES_TOLERANCE * sum_squares] = np.nan
        return variance

    var_product = compute_scaled_variance(
        sum_x, (x * x) @ mask_y
    ) * compute_scaled_variance(sum_y, mask_x @ (y * y))
    correlations = (overlap * (x @ y) - sum_x * sum_y) / np.sqrt(var_product)
    return np.broadcast_to(overlap.astype(np.int64), correlations.shape), correlations


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with the smallest node ID in their connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels
