"""Fixed-point iteration over DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.workspace import checkpoint_and_measure


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    unsettled: Column,
    steps_per_check: int = 1,
) -> DataFrame:
    """Apply ``step`` until no row matches the ``unsettled`` predicate, with no iteration limit.

    Each convergence check checkpoints the state in the same pass. This truncates the lineage and limits
    recomputation after executor loss to ``steps_per_check`` steps. ``step`` must keep a converged state converged.
    """
    while True:
        for _ in range(steps_per_check):
            state = step(state)
        state, unconverged_count = checkpoint_and_measure(state, F.count_if(unsettled))
        if not unconverged_count:
            return state
