"""DuckDB reference SQL for the exact results of :mod:`formcast.queries.backtests`."""

from formcast.queries.inputs_sql import ENTRIES_CTE, FOLDS_CTE, SHRINKAGE_CTE

_SCORES_CTE = """
scores AS (
    SELECT model, fold, count(prediction) AS scored,
        sqrt(avg(pow(prediction - target, 2))) AS rmse
    FROM predictions GROUP BY ALL
)"""

_SHRINKAGE_BACKTEST_CTE = f"""{ENTRIES_CTE}, {FOLDS_CTE}, {SHRINKAGE_CTE},
predictions AS (
    SELECT 'bayes_' || prior || '_prior' AS model, fold, id, target::DOUBLE AS target, prediction
    FROM blended
    UNION ALL SELECT 'simple_mean', fold, id, target, m FROM blended WHERE prior = 'global'
)"""

BACKTEST_SHRINKAGE = f"WITH {_SHRINKAGE_BACKTEST_CTE} SELECT * FROM predictions"

FOLD_SCORE_MATRIX = f"""
WITH {_SHRINKAGE_BACKTEST_CTE}, {_SCORES_CTE}
SELECT fold,
    max(rmse) FILTER (model = 'simple_mean') AS simple_mean,
    max(rmse) FILTER (model = 'bayes_global_prior') AS bayes_global_prior,
    max(rmse) FILTER (model = 'bayes_team_prior') AS bayes_team_prior,
    max(rmse) FILTER (model = 'bayes_position_prior') AS bayes_position_prior
FROM scores GROUP BY fold
"""

MODEL_ERROR_SUMMARY = f"""
WITH {_SHRINKAGE_BACKTEST_CTE}, {_SCORES_CTE}
SELECT model, count(*) AS scored, sqrt(avg(pow(prediction - target, 2))) AS pooled_rmse,
    (SELECT avg(rmse) FROM scores WHERE scores.model = predictions.model) AS mean_rmse
FROM predictions WHERE prediction IS NOT NULL GROUP BY model
"""

_BASELINE_SCORES_CTE = f"""{ENTRIES_CTE}, {FOLDS_CTE},
overall AS (SELECT fold, avg(target) AS anywhere FROM train GROUP BY ALL),
venues AS (SELECT fold, target_home, avg(target) AS there FROM train GROUP BY ALL),
predictions AS (
    SELECT fold, target, unnest(['last_points', 'venue_mean']) AS model,
        unnest([total_points, coalesce(there, anywhere)]) AS prediction
    FROM test JOIN overall USING (fold) LEFT JOIN venues USING (fold, target_home)
),
{_SCORES_CTE}"""

CUSTOM_MODEL_BACKTEST = f"WITH {_BASELINE_SCORES_CTE} SELECT * FROM scores"

RESUMED_VALIDATION = f"""
WITH {_BASELINE_SCORES_CTE}
SELECT *, (dense_rank() OVER (ORDER BY model != 'venue_mean' OR fold > 24))::INT AS attempt
FROM scores
"""
