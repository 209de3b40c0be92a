"""Rounding applied to centroids between iterations."""

import numpy as np

from kindred.functions.vectors import DECIMALS

_SCALE = 10.0**DECIMALS
# At or above this magnitude, the spacing between doubles exceeds the rounding precision.
_ROUNDING_LIMIT = 2.0**53 / _SCALE


def round_coordinates(values: np.ndarray) -> np.ndarray:
    """Round half away from zero to five decimals, matching Spark's ``round``.

    Ties are determined by the decimal representation, not the binary value: 0.000035 becomes 0.00004.
    Negative zero is normalized to zero.
    """
    magnitude = np.minimum(np.abs(values), _ROUNDING_LIMIT)
    scaled = np.floor(magnitude * _SCALE)
    scaled += (magnitude > scaled / _SCALE) & (magnitude >= (scaled + 0.5) / _SCALE)
    return (
        np.where(
            magnitude < _ROUNDING_LIMIT, np.copysign(scaled / _SCALE, values), values
        )
        + 0.0
    )
