"""Small test corpora. All texts here and in the tests are synthetic, generated from random syllables."""

import random
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourwise.definitions import load_definition
from hourwise.llm.texts import arrow_schema

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]

# Names that operators use for output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMN_NAMES = (
    "bucket",
    "bundle",
    "component",
    "component_id",
    "contaminated",
    "count",
    "digest",
    "epoch",
    "host",
    "id",
    "kept",
    "label",
    "leads",
    "line",
    "n_words",
    "node",
    "number",
    "path",
    "place",
    "score",
    "shape",
    "shard",
    "spans",
    "start",
    "tokens",
    "verdict",
    "version",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00\x00",
    "É \u00a0é\u3000 😀",
    "one two",
    "line\r\nline\r\n\n",
]


def generate_words(
    num_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words that rarely repeat."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Return the output of ``generate_words`` as one space-separated line."""
    return " ".join(generate_words(num_words, seed, syllables))


def table(
    spark: SparkSession, columns: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows``, spread across ``num_partitions`` partitions."""
    schema = arrow_schema(columns)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ID, text, and optional language and source, plus all ``CLASHING_COLUMN_NAMES``."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string, lang string, source string", rows)
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CLASHING_COLUMN_NAMES``."""
    return rows.withColumns({name: lit("extra") for name in CLASHING_COLUMN_NAMES})


def tally(rows: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns``."""
    return Counter(map(tuple, rows.select(*columns).collect()))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as a list of tuples."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql_definition(name: str, data_dir: str) -> Counter:
    """Run a SQL definition against the tables in ``data_dir`` and return its rows as a multiset."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return Counter(conn.execute(load_definition(name)).fetchall())


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to its connected component, using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def python_nodes(rows: DataFrame) -> list[str]:
    """Return the physical plan nodes that run Python code."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [
        line
        for line in plan.splitlines()
        if any(keyword in line for keyword in ("Python", "Pandas", "Arrow"))
    ]
