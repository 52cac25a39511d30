"""Hyperparameters for fuzzy c-means."""

from __future__ import annotations

import math
from dataclasses import dataclass

DEFAULT_CLUSTER_COUNT = 5
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Settings:
    """Membership parameters and stopping criteria for a fit.

    Attributes:
        fuzziness: The exponent m. Near 1 memberships are almost hard; they flatten as it grows.
        epsilon: A center is updated only if its candidate is more than ``epsilon ** 2`` away.
            Zero gives the standard algorithm, which updates every center in every iteration.
        max_iter: The maximum number of iterations.
        smoothing: Added to each distance to avoid division by zero when a point equals a center.
    """

    fuzziness: float = 10.0
    epsilon: float = 0.7
    max_iter: int = 5
    smoothing: float = 0.001

    def __post_init__(self) -> None:
        if not 1 < self.fuzziness < math.inf:
            raise ValueError(
                f"fuzziness must be finite and above 1, not {self.fuzziness}"
            )
        if not 0 <= self.epsilon < math.inf:
            raise ValueError(
                f"epsilon must be finite and at least 0, not {self.epsilon}"
            )
        if not 0 <= self.max_iter < math.inf:
            raise ValueError(
                f"max_iter must be finite and at least 0, not {self.max_iter}"
            )
        if not 0 < self.smoothing < math.inf:
            raise ValueError(
                f"smoothing must be finite and above 0, not {self.smoothing}"
            )

    @property
    def exponent(self) -> float:
        """The distance exponent: memberships scale with ``(distance + smoothing) ** -exponent``."""
        return 2 / (self.fuzziness - 1)

    @property
    def threshold(self) -> float:
        """The shift that a center must exceed to be updated."""
        return self.epsilon * self.epsilon
