"""Special functions over numpy arrays, for model likelihoods evaluated inside tasks."""

from __future__ import annotations

import math

import numpy as np

_SHIFT = 8
_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def log_gamma(z: np.ndarray | float) -> np.ndarray:
    """ln Gamma(z) for z > 0, elementwise.

    Shifts the argument up by eight with the recurrence Gamma(z + 1) = z Gamma(z)
    and applies Stirling's series there, accurate to about 1e-13.
    """
    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    series = (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + 1 / (12 * w) - 1 / (360 * w**3) + 1 / (1260 * w**5) - 1 / (1680 * w**7)
    shift = np.zeros_like(z)
    for i in range(_SHIFT):
        shift = shift + np.log(z + i)
    return series - shift
