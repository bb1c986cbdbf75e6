"""Helpers for running streaming jobs on incoming files or replayed historical data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hourwise.sources.folders import make_folder, move_folder, temporary_folder
from hourwise.sources.loads import write_batches

DEFAULT_NUM_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class ReplaySource:
    """Historical rows to replay and the column that defines their arrival order."""

    rows: DataFrame
    order: str


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def create_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Return a session for a new stream, whose state partition count is permanently set to ``state_partitions``.

    The default is the shuffle partition count if explicitly configured, or else one partition per
    core, since Spark's default of 200 would commit that many files in every batch.
    ``spark`` itself is never modified.
    """
    if (
        state_partitions is None
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None
    ):
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        state_partitions or spark.sparkContext.defaultParallelism,
    )
    return session


def replay(
    job: Callable[..., DataStreamWriter],
    *histories: ReplaySource,
    num_batches: int = DEFAULT_NUM_BATCHES,
    state_partitions: int | None = None,
) -> None:
    """Backtest a streaming job by replaying historical rows through it.

    ``job`` receives one stream per history. Each history is split into batches of roughly equal size,
    and the job restarts from its checkpoint for each batch, as it would on a schedule.
    See ``create_stream_session`` for ``state_partitions``.
    """
    spark = create_stream_session(histories[0].rows.sparkSession, state_partitions)
    with temporary_folder(spark, "replay") as folder:
        sources = [
            _StagedReplaySource(spark, history, f"{folder}/{index}", num_batches)
            for index, history in enumerate(histories)
        ]
        writer = job(*(source.stream for source in sources))
        while any([source.deliver_next() for source in sources]):
            run_available_now(writer, f"{folder}/checkpoint")


class _StagedReplaySource:
    """Historical rows staged once as batches, then moved into the stream's input directory one batch at a time."""

    def __init__(
        self, spark: SparkSession, history: ReplaySource, folder: str, num_batches: int
    ):
        self._spark = spark
        self._inbox = f"{folder}/inbox"
        schema = history.rows.schema
        self._waiting = write_batches(
            history.rows,
            _assign_batch_number(history, num_batches),
            f"{folder}/waiting",
        )
        make_folder(self._spark, self._inbox)
        self.stream = read_parquet_stream(self._spark, self._inbox, schema)

    def deliver_next(self) -> bool:
        """Move the next staged batch into the input directory. Return False if none remain."""
        if not self._waiting:
            return False
        batch_number = min(self._waiting)
        move_folder(
            self._spark,
            self._waiting.pop(batch_number),
            f"{self._inbox}/delivery-{batch_number}",
        )
        return True


def _assign_batch_number(history: ReplaySource, num_batches: int) -> Column:
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    boundaries = history.rows.agg(
        percentile_approx(history.order, quantiles, 100)
    ).scalar()
    return sum(
        (col(history.order) > boundaries[index]).cast("int")
        for index in range(num_batches)
    )
