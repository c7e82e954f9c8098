"""DuckDB SQL equivalents of the queries in :mod:`formcast.queries.features`."""

from formcast.queries.inputs_sql import (
    CLUBS_CTE,
    ENTRIES_CTE,
    FEATURE_ROWS_CTE,
    FIXTURES_CTE,
    MATCHES_CTE,
    METRICS,
    POSITIONS_CTE,
    SUMMED_COLUMNS,
    features_cte,
    running_sum_sql,
    rolling_aggregate_sql,
    ewma_cte,
)

_CAREER_WINDOW = "FROM matches WINDOW career AS (PARTITION BY element ORDER BY pos)"


def _rolling_means_sql(metrics: tuple[str, ...], spans: tuple[int, ...]) -> str:
    metric_spans = [(name, span) for span in spans for name in metrics]
    return ", ".join(
        f"{rolling_aggregate_sql('avg', name, span)} AS {name}_mean{span}"
        for name, span in metric_spans
    )


def _carried_rates_cte(table: str, group_keys: str) -> str:
    """Build a rates CTE that lags totals within each group, then accumulates them across groups."""
    return f"""
carried_{table} AS (
    SELECT * REPLACE (
        if(games IS NULL, NULL, sum(points) OVER through / nullif(sum(games) OVER through, 0))
            AS prior_rate
    )
    FROM (
        SELECT *, lag(total_points) OVER own AS points, lag(appearances) OVER own AS games
        FROM {table} WINDOW own AS (PARTITION BY {group_keys} ORDER BY gameweek)
    )
    WINDOW through AS (ORDER BY {group_keys}, gameweek)
)"""


_CARRIED_RATES_CTE = f"""{ENTRIES_CTE}, {CLUBS_CTE}, {POSITIONS_CTE},
{_carried_rates_cte("clubs", "team_code")}, {_carried_rates_cte("positions", "team_code, element_type")}"""

FEATURE_TABLE = f"WITH {FEATURE_ROWS_CTE} SELECT * FROM features"

FEATURE_CSV_HANDOFF = f"""
WITH {FEATURE_ROWS_CTE}
SELECT row_number() OVER (ORDER BY id, gameweek) - 1 AS row_index,
    CASE WHEN gameweek = max(gameweek) OVER () THEN 'forecast'
        WHEN target IS NOT NULL AND target_minutes > 60 THEN 'train' ELSE 'unused' END AS split,
    *
FROM features
"""

LEGACY_FEATURE_TABLE = f"""
WITH {_CARRIED_RATES_CTE}, {FIXTURES_CTE}, {features_cte("carried_clubs", "carried_positions")}
SELECT * FROM features
"""

BASIC_FEATURES = f"""
WITH {MATCHES_CTE}
SELECT element, pos, {", ".join(f"{name}::DOUBLE AS {name}" for name in SUMMED_COLUMNS)},
    {_rolling_means_sql(("total_points", "minutes"), (3, 10))},
    {running_sum_sql("total_points")} / ({running_sum_sql("appearances")} + 1) AS total_points_mean_all
{_CAREER_WINDOW}
"""

ROLLING_FORM = f"""
WITH {MATCHES_CTE}
SELECT element, pos, {_rolling_means_sql(METRICS, (3, 5, 10))},
    {rolling_aggregate_sql("stddev_samp", "total_points", 5)} AS total_points_std10
{_CAREER_WINDOW}
"""

EWMA_FORM = f"""
WITH {MATCHES_CTE},
stepped AS (SELECT *, row_number() OVER career AS step {_CAREER_WINDOW}),
{ewma_cte("stepped", "element", "step")}
SELECT element, pos, total_points_ewma, minutes_ewma, appearances_ewma
FROM stepped JOIN weighted USING (element, step)
"""

RUNNING_RATES = f"""
WITH {MATCHES_CTE}
SELECT element, pos, {", ".join(f"{running_sum_sql(name)} AS {name}_sum_all" for name in SUMMED_COLUMNS)},
    {", ".join(f"{c}_sum_all / (appearances_sum_all + 1) AS {c}_mean_all" for c in METRICS)}
{_CAREER_WINDOW}
"""

NEXT_MATCH_TARGETS = f"""
WITH {MATCHES_CTE}
SELECT element, pos, round,
    row_number() OVER career - 1 + min(round) OVER (PARTITION BY element) AS gameweek,
    lead(total_points) OVER career AS target, lead(minutes) OVER career AS target_minutes,
    lead(was_home) OVER career AS target_home, lead(opponent_team) OVER career AS target_team
{_CAREER_WINDOW}
"""

TEAM_TOTALS = f"WITH {ENTRIES_CTE}, {CLUBS_CTE} SELECT * EXCLUDE (prior_rate, recent_rate) FROM clubs"

TEAM_POSITION_TOTALS = f"""
WITH {ENTRIES_CTE}, {POSITIONS_CTE} SELECT * EXCLUDE (prior_rate, recent_rate) FROM positions
"""

TEAM_FORM_RATES = f"""
WITH {ENTRIES_CTE}, {CLUBS_CTE}
SELECT team_code, gameweek, total_points, appearances, prior_rate, recent_rate FROM clubs
"""

TEAM_POSITION_FORM_RATES = f"""
WITH {ENTRIES_CTE}, {POSITIONS_CTE}
SELECT team_code, element_type, gameweek, total_points, appearances, prior_rate, recent_rate
FROM positions
"""

CARRIED_GROUP_RATES = f"""
WITH {_CARRIED_RATES_CTE}
SELECT 'team_position' AS level, team_code, element_type, gameweek, prior_rate AS carried_rate
FROM carried_positions
UNION ALL SELECT 'team', team_code, 0, gameweek, prior_rate FROM carried_clubs
"""

SHRUNK_POINTS_ESTIMATES = f"""
WITH {FEATURE_ROWS_CTE} SELECT id, gameweek, bayes_global, bayes_team, bayes_team_pos FROM features
"""
