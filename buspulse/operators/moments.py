"""Single-pass means and covariances, and linear algebra on the resulting small matrix."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-11


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the mean vector (``means``) and the population covariance matrix (``covariances``)."""
    means = ", ".join(f"avg({name})" for name in columns)
    # Use a canonical argument order so that each symmetric covariance is computed only once.
    matrix = [
        ", ".join(f"covar_pop({min(a, b)}, {max(a, b)})" for b in columns)
        for a in columns
    ]
    covariances = ", ".join(f"array({row})" for row in matrix)
    return [
        expr(f"array({means}) as means"),
        expr(f"array({covariances}) as covariances"),
    ]


def is_singular(covariances: np.ndarray) -> bool:
    """Check whether any variable is constant or linearly dependent on the others. The check is scale-invariant."""
    variances = np.diag(covariances)
    if not (variances > 0).all():
        return True
    correlations = covariances / np.sqrt(np.outer(variances, variances))
    return bool(np.linalg.eigvalsh(correlations)[0] < _SINGULARITY_TOLERANCE)


def linear_combination(
    columns: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = [
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join([*terms, f"{float(intercept)!r}D"]))


def whitening_matrix(covariances: np.ndarray) -> list[list[float]]:
    """Return the lower triangular matrix that decorrelates centred variables and scales them to unit variance."""
    return np.linalg.inv(np.linalg.cholesky(covariances)).tolist()


def squared_mahalanobis(columns: Sequence[str]) -> Column:
    """Compute the squared Mahalanobis distance of ``columns``, using the ``means`` and ``whitening`` columns."""
    whitened = [
        " + ".join(
            f"whitening[{i}][{j}] * ({name} - means[{j}])"
            for j, name in enumerate(columns[: i + 1])
        )
        for i in range(len(columns))
    ]
    return expr(" + ".join(f"pow({deviation}, 2)" for deviation in whitened))
