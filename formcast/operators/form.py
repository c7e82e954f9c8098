"""Per-match player form features: rolling, exponentially weighted and season-to-date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formcast.functions.arrays import array_sum, array_length, array_last
from formcast.functions.scalars import appearance_flag
from formcast.operators.documents import TARGETS
from formcast.operators.timeline import Timeline

MATCH_FIELDS = ("minutes", "total_points", "was_home", "opponent_team")
BASE_COLUMNS = (*MATCH_FIELDS, "appearances")
FORM_METRICS = ("total_points", "minutes", "appearances")
SPANS = (3, 5, 10)
HALFLIFE = 10

# Despite its name, ``total_points_std10`` has always used a five-match window.
SPREAD_SPAN = 5


def with_base_columns(df: DataFrame) -> DataFrame:
    """Cast the available match fields to double and add a 0/1 ``appearances`` flag."""
    match_cols = {name: F.col(name) for name in MATCH_FIELDS if name in df.columns}
    base_cols = {**match_cols, "appearances": appearance_flag()}
    return df.withColumns(
        {name: expr.cast("double") for name, expr in base_cols.items()}
    )


def with_rolling_form(
    df: DataFrame,
    timeline: Timeline,
    metrics: Sequence[str] = FORM_METRICS,
    spans: Sequence[int] = SPANS,
    stddev_span: int = SPREAD_SPAN,
) -> DataFrame:
    """Add rolling means (``<metric>_mean<span>``) and the sample standard deviation of points.

    Results are null if the window is incomplete or contains a null. Arithmetic on lag columns is
    about twice as fast as sliding window frames, which recompute the aggregate for every row.
    """
    max_lag = max(*spans, stddev_span) - 1
    lags = {
        f"_{metric}_{offset}": (metric, offset)
        for metric in (*metrics, "total_points")
        for offset in range(1, max_lag + 1)
    }

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(metric, offset).over(window)
            for name, (metric, offset) in lags.items()
        }

    def get_span_columns(metric: str, span: int) -> list[str]:
        return [metric, *(f"_{metric}_{offset}" for offset in range(1, span))]

    def build_mean_sql(metric: str, span: int) -> str:
        return f"({' + '.join(get_span_columns(metric, span))}) / {span}"

    mean_points = build_mean_sql("total_points", stddev_span)
    sum_of_squares = " + ".join(
        f"pow({x} - {mean_points}, 2)"
        for x in get_span_columns("total_points", stddev_span)
    )
    return timeline.with_neighbours(df, build_lag_columns, behind=max_lag).selectExpr(
        *df.columns,
        *[
            f"{build_mean_sql(metric, span)} AS {metric}_mean{span}"
            for span in spans
            for metric in metrics
        ],
        f"sqrt(try_divide({sum_of_squares}, {stddev_span - 1})) AS total_points_std10",
    )


def with_weighted_form(
    df: DataFrame,
    timeline: Timeline,
    metrics: Sequence[str] = FORM_METRICS,
    halflife: float = HALFLIFE,
) -> DataFrame:
    """Add ``<metric>_ewma``, an exponentially weighted mean with ``halflife`` in matches."""
    return timeline.with_ewma(
        df, {f"{metric}_ewma": metric for metric in metrics}, halflife
    )


def per_appearance(total: Column, appearances: Column) -> Column:
    """Return a per-appearance rate, adding one to the denominator to damp small samples."""
    return total / (appearances + 1)


def with_running_rates(
    df: DataFrame, timeline: Timeline, columns: Sequence[str] = BASE_COLUMNS
) -> DataFrame:
    """Add running sums (``<column>_sum_all``) and form metric rates (``<column>_mean_all``).

    Nulls in preceding rows are ignored, but a null in the current row gives a null result.
    ``columns`` must include ``appearances``.
    """
    summed_df = timeline.with_running_sums(
        df, {f"{name}_sum_all": F.col(name) for name in columns}
    )
    sums = {
        f"{name}_sum_all": F.when(F.col(name).isNotNull(), F.col(f"{name}_sum_all"))
        for name in columns
    }
    rates = {
        f"{name}_mean_all": per_appearance(
            sums[f"{name}_sum_all"], F.col("appearances_sum_all")
        )
        for name in FORM_METRICS
        if name in columns
    }
    return summed_df.withColumns(sums | rates)


def with_final_rate(documents: DataFrame) -> DataFrame:
    """Add each document's final appearance count and points rate without exploding its history."""
    appearances = array_length(F.filter("history.minutes", lambda minutes: minutes > 0))
    points = F.col("history.total_points")
    total = F.when(array_last(points).isNotNull(), array_sum(points))
    return documents.withColumns(
        {
            "appearances_sum_all": appearances.cast("double"),
            "total_points_mean_all": per_appearance(total, appearances),
        }
    )


def with_gameweeks(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add a sequential ``gameweek`` to flat match rows, starting at each player's minimum round."""
    numbered_df = timeline.with_running_sums(df, {"_matches": F.lit(1)})
    min_round_df = timeline.with_least(numbered_df, "_first", "round")
    gameweek = F.col("_first") + F.col("_matches") - 1
    return min_round_df.withColumn("gameweek", gameweek).drop("_matches", "_first")


def with_targets(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Label flat match rows with the points, minutes, venue and opponent of the next row."""

    def build_target_columns(window: WindowSpec) -> dict[str, Column]:
        return {label: F.lead(name).over(window) for name, label in TARGETS.items()}

    return timeline.with_neighbours(df, build_target_columns, ahead=1)
