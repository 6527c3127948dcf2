"""ALS hyperparameters and search grids for tuning."""

import itertools
import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

# Default hyperparameter search space.
RANKS = (5, 10, 15)
REG_PARAMS = (0.01, 0.1, 1.0)
MAX_ITERS = (10, 15)


@dataclass(frozen=True, order=True)
class AlsSettings:
    """Hyperparameters for training ``rank`` latent factors over ``max_iter`` iterations.

    The regularization parameter ``reg_param`` is scaled by the number of ratings.
    """

    rank: int = 10
    reg_param: float = 0.1
    max_iter: int = 10
    seed: int = 1

    def __post_init__(self):
        if self.rank < 1 or self.max_iter < 1 or not self.reg_param > 0:
            raise ValueError(f"rank, reg_param and max_iter must be positive: {self}")


DEFAULT_SETTINGS = AlsSettings()


def build_settings_grid(
    ranks: Iterable[int] = RANKS,
    reg_params: Iterable[float] = REG_PARAMS,
    max_iters: Iterable[int] = MAX_ITERS,
) -> list[AlsSettings]:
    """Return all distinct hyperparameter combinations in ascending order."""
    combinations = itertools.product(ranks, map(float, reg_params), max_iters)
    return sorted({AlsSettings(*combination) for combination in combinations})


DEFAULT_GRID = tuple(build_settings_grid())


def sample_settings(
    grid: Sequence[AlsSettings], n_trials: int, seed: int = 1
) -> list[AlsSettings]:
    """Return a seeded sample of ``n_trials`` settings from the grid, without replacement."""
    return random.Random(seed).sample(list(grid), n_trials)
