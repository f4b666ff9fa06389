"""Estimate the session inactivity threshold for each category.

Log inter-event times are bimodal (within and between sessions); the threshold is where the two densities intersect
(Halfaker et al., "User Session Identification Based on Strong Regularities in Inter-activity Time", 2015).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, isnotnull, least, log, var_pop, when

from footfall.functions.clock import seconds_between
from footfall.operators.python_tasks import runs_on_executors
from footfall.operators.scans import LagSpec, with_lag_columns
from footfall.schema import DEFAULT_GAP, SESSION_KEYS

MIN_STDDEV = 0.1

# At this resolution, pauses of up to a century need fewer than 6000 bins, which bounds the input to each fit.
_BINS_PER_LOG_UNIT = 256
_CONVERGENCE_TOLERANCE = 1e-9
_FIT_SCHEMA = (
    "category string, pauses bigint, short_weight double, short_mean double, short_sd double, "
    "long_mean double, long_sd double, gap_seconds double"
)


def learn_session_gap(
    events: DataFrame, initial_gap: int = DEFAULT_GAP, min_pauses: int = 20
) -> DataFrame:
    """Fit a two-component Gaussian mixture to each category's log pauses, with ``gap_seconds`` at the intersection.

    Categories with fewer than ``min_pauses`` on either side of ``initial_gap`` are excluded.
    """
    event_times = events.select(*SESSION_KEYS, "event_time").distinct()
    pause = seconds_between("previous", "event_time")
    log_pause = log(pause)
    bins = (
        with_lag_columns(
            event_times, SESSION_KEYS, ["event_time"], previous=LagSpec("event_time")
        )
        .filter(isnotnull("previous"))
        .groupBy(
            "category",
            (pause <= initial_gap).alias("is_short"),
            floor(log_pause * _BINS_PER_LOG_UNIT).alias("bin"),
        )
        .agg(
            F.count("*").alias("pauses"),
            avg(log_pause).alias("mean"),
            var_pop(log_pause).alias("variance"),
        )
    )
    category_window = Window.partitionBy("category")
    pause_counts = [
        F.sum(when(col("is_short") == is_short, col("pauses")).otherwise(0))
        for is_short in (True, False)
    ]
    return (
        bins.withColumn(
            "smaller_side",
            least(*(count.over(category_window) for count in pause_counts)),
        )
        .filter(col("smaller_side") >= min_pauses)
        .groupBy("category")
        .applyInArrow(_fit_mixture, _FIT_SCHEMA)
    )


@runs_on_executors
def _fit_mixture(bins: pa.Table) -> pa.Table:
    """Run expectation-maximisation on one category's histogram, initialised from the split at the initial gap.

    There is no iteration limit: the minimum standard deviation bounds the likelihood, which guarantees convergence.
    """
    counts, bin_means, bin_variances = (
        bins[name].to_numpy() for name in ("pauses", "mean", "variance")
    )
    is_short = bins["is_short"].to_numpy()
    responsibilities = np.array([is_short, ~is_short], float)
    log_likelihood = -np.inf
    while True:
        soft_counts = responsibilities * counts
        component_size = soft_counts.sum(axis=1, keepdims=True)
        weight, mean = (
            component_size / counts.sum(),
            (soft_counts * bin_means).sum(axis=1, keepdims=True) / component_size,
        )
        squared_error = (bin_means - mean) ** 2 + bin_variances
        sd = np.maximum(
            np.sqrt(
                (soft_counts * squared_error).sum(axis=1, keepdims=True)
                / component_size
            ),
            MIN_STDDEV,
        )
        log_joint = np.log(weight / sd) - squared_error / (2 * sd**2)
        log_norm = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_norm)
        previous = log_likelihood
        log_likelihood = np.average(log_norm, weights=counts)
        if not np.isfinite(log_likelihood):
            raise ArithmeticError(
                f"the pauses of {bins['category'][0]} cannot be fitted with two distributions"
            )
        if log_likelihood - previous < _CONVERGENCE_TOLERANCE:
            break

    order = np.argsort(mean.ravel())
    weight, mean, sd = (values.ravel()[order] for values in (weight, mean, sd))
    params = {
        "short_weight": weight[0],
        "short_mean": mean[0],
        "short_sd": sd[0],
        "long_mean": mean[1],
        "long_sd": sd[1],
        "gap_seconds": _find_density_intersection(weight, mean, sd),
    }
    param_columns = {
        name: pa.array([value], pa.float64()) for name, value in params.items()
    }
    return pa.table(
        {"category": bins["category"][:1], "pauses": [counts.sum()], **param_columns}
    )


def _find_density_intersection(
    weight: np.ndarray, mean: np.ndarray, sd: np.ndarray
) -> float | None:
    """Return the pause in seconds at which the weighted densities intersect between the two means, or None."""
    coefficients = np.array(
        [-1 / (2 * sd**2), mean / sd**2, np.log(weight / sd) - mean**2 / (2 * sd**2)]
    )
    roots = np.roots(coefficients[:, 0] - coefficients[:, 1])
    return next(
        (
            float(np.exp(root.real))
            for root in roots
            if not root.imag and mean[0] <= root.real <= mean[1]
        ),
        None,
    )
