"""Small job metadata values stored in a table's directory and ignored by table readers."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hourwise.sources.folders import (
    exists,
    make_folder,
    partition_labels,
    read_text,
    write_text,
)


@dataclass(frozen=True)
class TableMetadata:
    """Key-value metadata and high-water marks for the table at ``table_path``."""

    spark: SparkSession
    table_path: str

    @property
    def _folder(self) -> str:
        return f"{self.table_path}/_notes"

    def write(self, key: str, value: object) -> None:
        """Store a JSON-serializable ``value`` under ``key``, overwriting any previous value."""
        write_text(self.spark, f"{self._folder}/{key}.json", json.dumps(value))

    def read(self, key: str) -> object:
        """Return the value for ``key``, or None if its file is missing or was left empty by an interrupted write."""
        location = f"{self._folder}/{key}.json"
        return (
            json.loads(read_text(self.spark, location) or "null")
            if exists(self.spark, location)
            else None
        )

    def raise_mark(self, key: str, value: str) -> None:
        """Record a high-water mark value. Values are append-only, so a failure cannot lower the mark."""
        make_folder(self.spark, f"{self._folder}/{key}={value}")

    def mark(self, key: str) -> str | None:
        """Return the high-water mark for ``key``, or None if none has been recorded."""
        values = (
            partition_labels(self.spark, self._folder, key)
            if exists(self.spark, self._folder)
            else []
        )
        return max(values, default=None)
