"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.sources.tables import create_local_dataframe

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "_fact0 _key0 _record0 block component content count label level level0 name place size tokens"
    " value variant weight"
).split() + ["dotted.name"]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    df = create_local_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def collect_and_check_columns(df: DataFrame) -> list:
    """Collect ``df`` and assert that the conflicting columns from :func:`documents` are intact."""
    rows = df.collect()
    assert set(CONFLICTING_COLUMN_NAMES) <= set(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba de fi go ku la me ni or pu ré sa to ün ve wi".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = generate_words(rng, n_words)
    return " ".join(
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, n_words, 9)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
