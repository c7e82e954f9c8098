"""Convergence checks for iterative algorithms."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """An algorithm reached its iteration limit and returned an estimate that had not converged."""


def check_converged(algorithm_name: str, residual: float, tolerance: float) -> None:
    """Warn if an algorithm's final ``residual`` exceeds ``tolerance``."""
    if residual > tolerance:
        message = f"{algorithm_name} ran out of steps at {residual:.3g}, above the tolerance of {tolerance:g}"
        warnings.warn(message, ConvergenceWarning, stacklevel=3)
