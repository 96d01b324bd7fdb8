"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatecast.definitions import build_definition_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "It's  two  spaces,\ta tab.\n\n And we'll end in a space ",
    "no\N{NO-BREAK SPACE} break \N{EM SPACE}wide\N{IDEOGRAPHIC SPACE} \x85next \x1cfile",
    "Ünï çödé İ ß слово слово 漢字かな 🙂🦩 e\N{COMBINING ACUTE ACCENT} \x00 \N{LOWER ONE EIGHTH BLOCK}",
    "<|endoftext|> <s> </s> <unk> <0x41> 12345.678, a.b,c",
    "x" * 3000,
]


def make_random_text(seed: int, num_words: int, alphabet: str = "aeinorstu") -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}at{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, null, negative and duplicate ids, and a duplicate row."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, make_random_text(1, 40_000)),
        (None, "without an id"),
        (None, None),
    ]
    return [*rows, (50, "twice"), (50, "twice"), (50, "same id")]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *colliding_names: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra string columns for testing name collisions."""
    extra_columns = {
        name: F.lit(f"own {name}") for name in (*colliding_names, "with.dot")
    }
    return (
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
        .coalesce(3)
        .withColumns(extra_columns)
    )


def run_reference_sql_on_table(job_name: str, data_dir: str, table: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB against one table in ``data_dir``."""
    with duckdb.connect(config={"threads": 1}) as conn:
        conn.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(table)
        return pa.table(conn.sql(build_definition_sql(job_name)).arrow())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
