"""Sequential recurrences evaluated inside one task per series (NumPy).

A daily series is bounded by the calendar, so one grouped-map task per
series holds a few thousand values at most.
"""

from __future__ import annotations

import numpy as np


def ewm_past(values: np.ndarray, span: int) -> np.ndarray:
    """Exponentially weighted mean of the earlier non-null values at each position.

    alpha = 2 / (span + 1).  The earliest observation weighs (1 - alpha)^age and
    later ones alpha (1 - alpha)^age, age counted in rows; NaN marks a missing
    value.  Position t sees rows before t only; NaN where none is observed.
    """
    alpha = 2.0 / (span + 1)
    beta = 1.0 - alpha
    out = np.full(len(values), np.nan)
    mean, weight, last = 0.0, 0.0, -1
    for i, x in enumerate(values):
        if last >= 0:
            out[i] = mean
        if not np.isnan(x):
            if last < 0:
                mean, weight = float(x), 1.0
            else:
                decayed = weight * beta ** (i - last)
                weight = decayed + alpha
                mean = mean + (alpha / weight) * (float(x) - mean)
            last = i
    return out


def ewm_state(values: np.ndarray, span: int):
    """(mean, weight, last index) after consuming ``values``; used to continue a recurrence."""
    alpha = 2.0 / (span + 1)
    beta = 1.0 - alpha
    mean, weight, last = 0.0, 0.0, -1
    for i, x in enumerate(values):
        if not np.isnan(x):
            if last < 0:
                mean, weight = float(x), 1.0
            else:
                weight = weight * beta ** (i - last) + alpha
                mean = mean + (alpha / weight) * (float(x) - mean)
            last = i
    return mean, weight, last
