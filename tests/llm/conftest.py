from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from hourwise.llm import frames


@pytest.fixture
def stage(spark) -> Iterator[frames.Stage]:
    with frames.temporary_stage(spark) as temp_stage:
        yield temp_stage


@pytest.fixture
def staged_plans(monkeypatch) -> list[DataFrame]:
    """Capture every intermediate DataFrame that an operator stages."""
    staged_dfs, original_write = [], frames._written

    def capture_write(df, *destination):
        staged_dfs.append(df)
        return original_write(df, *destination)

    monkeypatch.setattr(frames, "_written", capture_write)
    return staged_dfs


@pytest.fixture
def without_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins so that every join uses the same strategy as on large data."""
    monkeypatch.setattr("hourwise.operators.joins.MOST_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
