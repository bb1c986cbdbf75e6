"""Caching and state helpers for ``foreachBatch`` jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hourwise.sources.layouts import Layout, SinglePartition
from hourwise.sources.table import Table


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Checkpointing each batch would accumulate files indefinitely."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def state_layout(schema: StructType) -> Layout:
    """Return the layout of the table backing a ``MicroBatchState``."""
    return Layout(schema, SinglePartition("turn"))


@dataclass(frozen=True)
class MicroBatchState:
    """State persisted between micro-batches, with one row per key.

    Unlike a stateful Python function, this lets a job aggregate a batch before its shuffle and
    stay in the JVM. Batches alternate between two partitions, so a batch retried after a failure
    reads the same input state. The table is tied to the job's checkpoint: reset both or neither.
    """

    table: Table

    def before(self, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch."""
        return self.table.ensure().read_partitions(
            [self._turn(batch_id - 1)] if batch_id else []
        )

    def hand_on(self, batch_id: int, state_df: DataFrame) -> None:
        """Save this batch's state for the next batch."""
        self.table.write_partition(self._turn(batch_id), state_df)

    @staticmethod
    def _turn(batch_id: int) -> str:
        return "odd" if batch_id % 2 else "even"
