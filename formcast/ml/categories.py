"""One-hot encoding of the next opponent, the club and the position, without dropping a level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.operators.ranking import with_rank

# Maps each category to its feature column, in indicator order.
CATEGORIES = {
    "opponent": "target_team",
    "team": "team_code",
    "position": "element_type",
}
MISSING_LEVEL = 999

# Optional category, used only by models that request it.
PLAYER = "player"
_COLUMNS = {**CATEGORIES, PLAYER: "id"}


def level_sql(category: str) -> str:
    """Return SQL for a category's level as a bigint, with ``MISSING_LEVEL`` for nulls."""
    return f"coalesce(bigint({_COLUMNS[category]}), {MISSING_LEVEL}L)"


def level(category: str) -> Column:
    """Return :func:`level_sql` as a column."""
    return F.expr(level_sql(category))


def levels(df: DataFrame) -> DataFrame:
    """Return each distinct level with its ``indicator`` name and row count (``entries``)."""
    wide_df = df.select([level(category).alias(category) for category in CATEGORIES])
    grouped = wide_df.unpivot([], list(CATEGORIES), "category", "level").groupBy(
        "category", "level"
    )
    return grouped.agg(
        F.concat_ws("_", "category", "level").alias("indicator"),
        F.count("*").alias("entries"),
    )


def vocabulary(df: DataFrame) -> DataFrame:
    """Return the :func:`levels` with a zero-based ``index``, ordered by category, then level."""
    order = [F.array_position(F.lit(list(CATEGORIES)), F.col("category")), "level"]
    ranked_df = with_rank(levels(df), order)
    return ranked_df.withColumn("index", (F.col("rank") - 1).cast("int")).drop("rank")


def encode(df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add each category's index in a :func:`vocabulary`, and the vocabulary size as ``width``.

    An unseen level sets no indicator and gets a null ``<category>_index``.
    """
    for category in CATEGORIES:
        lookup_df = vocabulary_df.filter(F.col("category") == category).select(
            F.col("level").alias("_level"), F.col("index").alias(f"{category}_index")
        )
        df = df.withColumn("_level", level(category)).join(lookup_df, "_level", "left")
    width = vocabulary_df.agg(F.count("*").cast("int")).scalar()
    return df.drop("_level").withColumn("width", width)
