"""Check that fitting limits codegen method size for wide scans and restores the session config."""

from contextlib import ExitStack

import pytest

from formcast.ml.folds import backtest_folds
from formcast.ml.shrinkage import RunningMean
from formcast.ml.training import fit_models
from formcast.session import sql_settings, wide_steps_apart

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(
    ("settings", "expected"), [({}, "2500"), ({HUGE_METHOD_LIMIT_KEY: "8000"}, "8000")]
)
def test_fit_sets_huge_method_limit_unless_already_configured(
    spark, settings, expected
):
    observed_limits = []
    models = {"mean": RunningMean()}

    def record_limit(_fits):
        observed_limits.append(spark.conf.get(HUGE_METHOD_LIMIT_KEY))

    with sql_settings(spark, settings):
        fit_models(spark.range(3), models, backtest_folds([2]), on_fitted=record_limit)
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) == settings.get(
            HUGE_METHOD_LIMIT_KEY
        )
    assert observed_limits == [expected]


def test_overlapping_contexts_do_not_leak_huge_method_limit(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(wide_steps_apart(spark))
        second.enter_context(wide_steps_apart(spark))
        first.close()
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
