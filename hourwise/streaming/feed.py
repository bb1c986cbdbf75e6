"""Continuous ingestion of the raw JSON feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc
from pyspark.sql.streaming import DataStreamWriter

from hourwise.operators.feed import is_accepted, parse_feed
from hourwise.operators.versions import first_per_key
from hourwise.plans.ingest import quarantine_rejected
from hourwise.schemas import WINDOW_KEY
from hourwise.sources.table import Table
from hourwise.streaming.batches import cached


def ingest_feed(
    lines: DataFrame, windows: Table, quarantine: Table
) -> DataStreamWriter:
    """Append the first accepted line for each window and quarantine rejected lines.

    Duplicates must be detected however late they arrive. The target table already holds every
    window, so each batch is deduplicated against the affected hours and the stream stays stateless.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_feed(batch_df)) as parsed_df:
            deduplicated_df = first_per_key(
                parsed_df.filter(is_accepted()), WINDOW_KEY, asc("line_id")
            )
            windows.ensure().append_new(deduplicated_df, WINDOW_KEY)
            quarantine_rejected(parsed_df, quarantine)

    return lines.writeStream.foreachBatch(write_batch)
