"""Statistics for exploratory charts: linear fits, bivariate summaries, histograms and counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.timeline import cumulative_window
from formcast.sources.scratch import materialise
from formcast.sources.tables import create_local_dataframe

_EDGE_TOLERANCE = 1e-9

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _has_distinct_values(column: Column | str) -> Column:
    """Check for at least two distinct values; testing the variance is prone to rounding error."""
    return F.min(column) < F.max(column)


def fit_lines(df: DataFrame, pairs: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Fit a least-squares line to each named pair of ``(x, y)`` columns in a single pass.

    Points with a null coordinate are ignored. The fit is null with fewer than two distinct x values.
    """
    fits = []
    for name, (x, y) in pairs.items():
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        covariance = F.covar_pop(x, y)
        slope = F.when(_has_distinct_values(x), F.try_divide(covariance, F.var_pop(x)))
        r_squared = F.when(
            _has_distinct_values(y), F.try_divide(slope * covariance, F.var_pop(y))
        ).otherwise(1)
        fits.append(
            F.struct(
                F.lit(name).alias("pair"),
                F.count(x).alias("points"),
                slope.alias("slope"),
                (F.avg(y) - slope * F.avg(x)).alias("intercept"),
                F.when(_has_distinct_values(x), r_squared).alias("r2"),
            )
        )
    return df.agg(F.array(*fits).alias("lines")).select(F.inline("lines"))


def pair_summary(df: DataFrame, group_col: str, x: str, y: str) -> DataFrame:
    """Compute means, sample variances, covariance and correlation of each group's complete rows."""
    covariance = F.covar_samp(x, y)
    correlation = F.try_divide(covariance, F.sqrt(F.var_samp(x) * F.var_samp(y)))
    return (
        df.dropna(subset=[group_col, x, y])
        .groupBy(group_col)
        .agg(
            F.count("*").alias("points"),
            *[F.avg(name).alias(f"mean_{name}") for name in (x, y)],
            *[F.var_samp(name).alias(f"var_{name}") for name in (x, y)],
            covariance.alias("covariance"),
            F.when(
                _has_distinct_values(x) & _has_distinct_values(y), correlation
            ).alias("correlation"),
        )
    )


def histogram(df: DataFrame, column: Column, bins: int = 10) -> DataFrame:
    """Count values in ``bins`` equal-width bins between the minimum and maximum.

    A value on an inner edge belongs to the upper bin. If all values are equal, the range extends
    0.5 on either side. The result is empty if there are no non-null values.
    """
    spark = df.sparkSession
    value_counts = materialise(df.groupBy(column.alias("value")).count().dropna())
    low, high = value_counts.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_local_dataframe(
            spark, [], "bin int, low double, high double, entries bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    edges = [low + width * index for index in range(bins)] + [float(high)]
    bins_df = create_local_dataframe(
        spark,
        zip(range(1, bins + 1), edges, edges[1:]),
        "bin int, low double, high double",
    )
    bin_number = F.least(
        F.floor((F.col("value") - low + _EDGE_TOLERANCE) / width) + 1, F.lit(bins)
    )
    bin_counts = value_counts.groupBy(bin_number.cast("int").alias("bin")).agg(
        F.sum("count").alias("entries")
    )
    return bins_df.join(bin_counts, "bin", "left").fillna(0, "entries")


def counts_above(df: DataFrame, column: str, thresholds: range) -> DataFrame:
    """Count the rows strictly above each of the ascending ``thresholds`` as ``selected``.

    Each row is bucketed once, by the highest threshold it exceeds. The bucket counts, one row per
    threshold, are then summed cumulatively in descending order.
    """
    start, step = thresholds.start, thresholds.step
    capped_value = F.least(F.col(column), F.lit(thresholds[-1] + step))
    bucket = start + (F.ceil((capped_value - start) / step) - 1) * step
    bucket_counts = (
        df.filter(F.col(column) > start).groupBy(bucket.alias("threshold")).count()
    )
    thresholds_df = df.sparkSession.range(start, thresholds.stop, step, 1).toDF(
        "threshold"
    )
    cumulative_count = F.sum("count").over(
        cumulative_window(Window.orderBy(F.desc("threshold")))
    )
    return thresholds_df.join(bucket_counts, "threshold", "left").select(
        F.col("threshold").cast("int"),
        F.coalesce(cumulative_count, F.lit(0)).alias("selected"),
    )


def approx_distinct_per_range(
    df: DataFrame, key_col: str, period_col: str, periods: range
) -> DataFrame:
    """Estimate the number of distinct keys in every range of consecutive ``periods``.

    A single pass builds a HyperLogLog sketch per period. Each range is a union of those sketches,
    so the keys themselves are never shuffled.
    """
    sketches = (
        df.filter(F.col(period_col).between(periods[0], periods[-1]))
        .groupBy(F.col(period_col).alias("end"))
        .agg(F.hll_sketch_agg(key_col, _SKETCH_BITS).alias("sketch"))
    )
    end_periods = df.sparkSession.range(periods.start, periods.stop, 1, 1).toDF("end")
    ranges = end_periods.join(sketches, "end", "left").withColumn(
        "start", F.explode(F.sequence(F.lit(periods.start), "end"))
    )
    merged_sketch = F.hll_union_agg("sketch").over(
        cumulative_window(Window.partitionBy("start").orderBy("end"))
    )
    return ranges.select(
        F.col("start").cast("int"),
        F.col("end").cast("int"),
        F.hll_sketch_estimate(merged_sketch).alias("estimate"),
    )


def approx_percentiles(
    df: DataFrame,
    metrics: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of each non-empty metric, with a rank error of at most ``1/accuracy``."""
    probabilities = [percent / 100 for percent in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("entries"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, accuracy
            ).alias("values"),
        )
        for name in metrics
    ]
    percent = F.get(F.lit(list(percentiles)), "index").alias("percent")
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("metric", "entries", F.posexplode("values").alias("index", "value"))
        .select("metric", percent, "entries", "value")
    )
