"""Iterative DataFrame transformations with periodic checkpoints to truncate lineage."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderlake.sources.scratch import Stage

# Beyond this many iterations, query planning costs more than writing a checkpoint.
_CHECKPOINT_INTERVAL = 5


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], passes: int, stage: Stage
) -> DataFrame:
    """Apply ``step`` a fixed number of times, checkpointing the state periodically and after the last iteration.

    ``step`` should reference its input only once, so that the plan grows linearly between checkpoints.
    """
    for iteration in range(1, passes + 1):
        state = step(state)
        if iteration == passes or iteration % _CHECKPOINT_INTERVAL == 0:
            state = stage(state)
    return state
