"""Helpers for iterative jobs: each round's state is computed once, and lineage is cut regularly.

Iterated DataFrames reference the previous round's plan, so without a cut
the plan (and the time to analyse and describe it) grows with every round.
:class:`Loop` persists each new state and runs the round's one action on
it, so the state is computed once; every ``every`` rounds the state is also
written as a reliable checkpoint, so plans stay short and a lost executor's
partitions are re-read from the checkpoint instead of recomputed from the
first round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Rounds between reliable checkpoints of loop state.  A round's state usually
# appears twice in the next round's plan, so the plan description doubles with
# every round that is only cached; a short interval keeps it small.
CHECKPOINT_EVERY = 3


def materialize(df: DataFrame) -> DataFrame:
    """Persist ``df`` so that the action that follows computes it once and later uses reuse it."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _metrics_row(df: DataFrame, metrics: tuple[Column, ...]) -> Row:
    return df.agg(*(metrics or (F.count(F.lit(1)).alias("n"),))).first()


def settle(df: DataFrame, *metrics: Column) -> tuple[DataFrame, Row]:
    """Compute ``df`` once, checkpoint it, and return (checkpointed frame, row of ``metrics``).

    With no metrics the row holds the row count.
    """
    cached = materialize(df)
    cp = cached.checkpoint(eager=False)
    row = _metrics_row(cp, metrics)
    cached.unpersist()
    return cp, row


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (computing it once) and continue from the written copy."""
    return settle(df)[0]


class Loop:
    """Owns the state of one iteration: persists each round, checkpoints every ``every`` rounds.

    Cached rounds are released at each checkpoint, or only by :meth:`release`
    when ``keep`` is set (for loops that combine every round's output at the end).
    """

    def __init__(self, every: int | None = None, keep: bool = False):
        self.every = CHECKPOINT_EVERY if every is None else every
        self.keep = keep
        self.rounds = 0
        self._held: list[DataFrame] = []

    def step(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, Row]:
        """Materialise the next state and return it with the row of ``metrics``."""
        self.rounds += 1
        cached = materialize(df)
        if self.every and self.rounds % self.every == 0:
            state = cached.checkpoint(eager=False)
            row = _metrics_row(state, metrics)
            cached.unpersist()
            if not self.keep:
                self.release()
        else:
            state = cached
            row = _metrics_row(state, metrics)
            self._held.append(cached)
        return state, row

    def release(self) -> None:
        """Drop every cached state this loop still holds."""
        for df in self._held:
            df.unpersist()
        self._held = []
