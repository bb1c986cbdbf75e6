import os
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hourwise.session import create_local_session
from hourwise.sources import layouts
from hourwise.sources.layouts import Layout
from hourwise.sources.table import Table
from hourwise.sources.warehouse import Warehouse
from tests.rows import make_df

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session whose time zone has a half-hour offset and DST, to expose time zone-dependent results."""
    session = create_local_session(shuffle_partitions=4, memory="2g")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the small sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Callable[..., Table]:
    """Return a factory for tables with a given layout; if ``rows`` is omitted, no directory is created."""
    table_ids = count()

    def make_table(layout: Layout, rows: Iterable[dict] | None = None) -> Table:
        new_table = Table(spark, str(tmp_path / f"table-{next(table_ids)}"), layout)
        if rows is not None:
            new_table.append(make_df(spark, layout.schema, rows))
        return new_table

    return make_table


@pytest.fixture
def warehouse(table: Callable[..., Table]) -> Callable[..., Warehouse]:
    """Return a factory that builds the tables for a refresh from source windows and optional stored features."""

    def make_warehouse(
        windows: Iterable[dict] | None, features: Iterable[dict] | None = None
    ) -> Warehouse:
        source = table(layouts.INGESTED_SOURCE, windows)
        return Warehouse(
            source, table(layouts.FEATURES, features), table(layouts.AUDIT)
        )

    return make_warehouse
