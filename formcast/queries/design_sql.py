"""DuckDB reference SQL for the exact results of :mod:`formcast.queries.design`."""

from formcast.queries.inputs_sql import (
    ENTRIES_CTE,
    FEATURE_ROWS_CTE,
    FIXTURES_CTE,
    FOLDS_CTE,
)
from formcast.schemas import MODEL_INPUTS

BACKTEST_SPLIT_SIZES = f"""
WITH {ENTRIES_CTE}, {FOLDS_CTE},
trained AS (
    SELECT fold, count(target) AS train_rows, avg(target) AS train_mean
    FROM folds LEFT JOIN train USING (fold) GROUP BY fold
)
SELECT fold, train_rows, count(target) AS test_rows, train_mean,
    sqrt(avg(pow(target - train_mean, 2))) AS baseline_rmse
FROM trained LEFT JOIN test USING (fold) GROUP BY ALL
"""

_LEVELS_CTE = f"""{ENTRIES_CTE}, {FIXTURES_CTE},
levels AS (
    SELECT id, gameweek, unnest([1, 2, 3]) AS place,
        unnest(['opponent', 'team', 'position']) AS category,
        unnest([coalesce(c, 999) FOR c IN [target_team, team_code, element_type]]) AS level
    FROM fixtures
)"""

CATEGORY_LEVELS = f"""
WITH {_LEVELS_CTE}
SELECT category, level, category || '_' || level AS indicator, count(*) AS entries
FROM levels GROUP BY ALL
"""

ONE_HOT_CATEGORIES = f"""
WITH {_LEVELS_CTE},
indexed AS (SELECT *, (dense_rank() OVER (ORDER BY place, level) - 1)::INT AS i FROM levels)
SELECT id, gameweek, max(i) FILTER (place = 1) AS opponent_index,
    max(i) FILTER (place = 2) AS team_index, max(i) FILTER (place = 3) AS position_index,
    (SELECT max(i) + 1 FROM indexed) AS width
FROM indexed GROUP BY id, gameweek
"""


def _min_max_scale_sql(column: str) -> str:
    mean_sql, min_sql, max_sql = (
        f"{agg}({column}) FILTER (week < 36) OVER ()" for agg in ("avg", "min", "max")
    )
    range_sql = f"if({max_sql} = {min_sql}, 1, {max_sql} - {min_sql})"
    return f"(coalesce({column}, {mean_sql}) - {min_sql}) / {range_sql} AS {column}"


SCALED_DESIGN_MATRIX = f"""
WITH {FEATURE_ROWS_CTE}
SELECT id, week, if(week < 36, 'train', 'test') AS split, target,
    {", ".join(_min_max_scale_sql(name) for name in MODEL_INPUTS)}
FROM (
    SELECT *, gameweek AS week FROM features
    WHERE target IS NOT NULL AND target_minutes > 60 AND gameweek <= 36
)
"""
