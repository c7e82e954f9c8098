"""Check form features over long histories against pandas, with and without segmentation."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formcast.operators import form
from formcast.operators.timeline import Timeline
from tests.comparing import assert_same_table

KEY = ["element", "pos"]
FULL_TIMELINE = Timeline(*KEY, longest=700)


@pytest.fixture(scope="module")
def matches():
    """Return four player histories: long, widely spaced, all-null and single-row."""
    rng = np.random.default_rng(3)
    positions = {
        1: np.cumsum(rng.choice([1, 1, 1, 2, 40], 600)) - 50,
        2: [-(2**31), *range(0, 30_000, 1000), 2**31 - 1],
        3: range(12),
        4: [7],
    }
    pdf = pd.DataFrame(
        [(e, int(p)) for e, ps in positions.items() for p in ps], columns=KEY
    )
    for name in ("round", *form.MATCH_FIELDS):
        values = rng.integers(0, 12, len(pdf)).astype(float)
        pdf[name] = np.where(
            (rng.random(len(pdf)) < 0.04) | (pdf.element == 3), np.nan, values
        )
    pdf.loc[200:420, "total_points"] = np.nan
    return pdf.assign(appearances=(pdf.minutes > 0).astype(float))


@pytest.fixture(
    params=[FULL_TIMELINE, Timeline(*KEY, span=4), Timeline(*KEY, span=300)], ids=str
)
def timeline(request):
    return request.param


def make_shuffled_dataframe(spark, pdf):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1), preserve_index=False)
    )


def assert_columns(actual, matches, expected):
    expected_table = pa.Table.from_pandas(
        matches[KEY].assign(**expected), preserve_index=False
    )
    assert_same_table(actual.select(*KEY, *expected), expected_table)


def per_player(matches, column, func):
    return matches.groupby("element")[column].transform(func)


def test_rolling_form(spark, matches, timeline):
    expected = {
        f"{metric}_mean{span}": per_player(
            matches, metric, lambda s, n=span: s.rolling(n).mean()
        )
        for metric in form.FORM_METRICS
        for span in form.SPANS
    }
    rolling_std = per_player(matches, "total_points", lambda s: s.rolling(5).std())
    expected["total_points_std10"] = rolling_std
    assert_columns(
        form.with_rolling_form(make_shuffled_dataframe(spark, matches), timeline),
        matches,
        expected,
    )


def test_running_rates(spark, matches, timeline):
    sums = {f"{c}_sum_all": per_player(matches, c, "cumsum") for c in form.BASE_COLUMNS}
    rate = {
        "minutes_mean_all": sums["minutes_sum_all"] / (sums["appearances_sum_all"] + 1)
    }
    actual = form.with_running_rates(make_shuffled_dataframe(spark, matches), timeline)
    assert_columns(actual, matches, sums | rate)


@pytest.mark.parametrize("halflife", [0.3, 10])
def test_weighted_form(spark, matches, timeline, halflife):
    expected = {
        f"{metric}_ewma": per_player(
            matches, metric, lambda s: s.ewm(halflife=halflife).mean()
        )
        for metric in form.FORM_METRICS
    }
    actual = form.with_weighted_form(
        make_shuffled_dataframe(spark, matches), timeline, halflife=halflife
    )
    assert_columns(actual, matches, expected)


def test_gameweeks_and_targets(spark, matches, timeline):
    expected = {
        "gameweek": matches.groupby("element").cumcount()
        + per_player(matches, "round", "min"),
        "target": matches.groupby("element").total_points.shift(-1),
        "target_team": matches.groupby("element").opponent_team.shift(-1),
    }
    actual = form.with_targets(
        form.with_gameweeks(make_shuffled_dataframe(spark, matches), timeline), timeline
    )
    assert_columns(actual, matches, expected)


def test_ewma_weights_do_not_overflow_or_underflow_on_long_history(spark):
    points = pd.Series(np.random.default_rng(5).integers(-2, 20, 70_000), dtype=float)
    points[15_001:55_000] = np.nan
    pdf = pd.DataFrame({"element": 1, "pos": points.index, "total_points": points})
    df = make_shuffled_dataframe(spark, pdf)
    actual = form.with_weighted_form(df, Timeline(*KEY).measured(df), ["total_points"])
    assert_columns(actual, pdf, {"total_points_ewma": points.ewm(halflife=10).mean()})


def test_skewed_key_is_split_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS element", "id AS pos", "xxhash64(id) AS noise"
    )
    sums_df = Timeline(*KEY).measured(df).with_running_sums(df, {"count": F.lit(1)})
    stats_df = sums_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("count"), F.max("noise")
    )
    partition_sizes, running_counts = zip(
        *(row[1:3] for row in stats_df.collect()), strict=True
    )
    assert max(running_counts) == 300_000
    assert max(partition_sizes) < 200_000


def test_halflife_must_be_positive(spark, matches):
    with pytest.raises(ValueError, match="halflife"):
        FULL_TIMELINE.with_ewma(
            make_shuffled_dataframe(spark, matches), {"mean": "minutes"}, 0
        )
