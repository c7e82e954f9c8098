"""DuckDB reference SQL for the exact results of :mod:`formcast.queries.exploration`."""

from formcast.queries.inputs_sql import (
    DOCUMENTS_CTE,
    ENTRIES_CTE,
    MATCHES_CTE,
    catalogue_cte,
)

_COUNT_COLUMNS = (
    "minutes total_points goals_scored assists attempted_passes completed_passes dribbles tackled"
    " clearances_blocks_interceptions"
).split()

_TOTALS_CTE = f"""{MATCHES_CTE},
totals AS (
    SELECT element, count(*) AS matches, sum(appearances)::BIGINT AS appearances,
        {", ".join(f"sum({name})::BIGINT AS {name}" for name in _COUNT_COLUMNS)},
        sum(ict_index) AS ict_index,
        (sum(errors_leading_to_goal) + sum(errors_leading_to_goal_attempt))::BIGINT AS errors
    FROM matches GROUP BY element
)"""


def _range_total_sql(field: str, start: int, end: int) -> str:
    return (
        f"list_sum([e.{field} FOR e IN history IF e.round BETWEEN {start} AND {end}])"
    )


EXPLORE_PLAYERS = f"""
WITH {catalogue_cte("max")}
SELECT id, first_name || ' ' || second_name AS name, total_points::DOUBLE AS x,
    now_cost::DOUBLE AS y, count(*) OVER () AS selected
FROM catalogue WHERE minutes > 900
"""

EXPLORE_RANGE = f"""
WITH {DOCUMENTS_CTE}, {catalogue_cte("max")}
SELECT player_id AS id, first_name || ' ' || second_name AS name,
    {_range_total_sql("goals_scored", 1, 38)}::DOUBLE AS x,
    {_range_total_sql("assists", 1, 38)}::DOUBLE AS y, count(*) OVER () AS selected
FROM documents LEFT JOIN catalogue ON catalogue.id = player_id
"""

RANGE_LEADERBOARD = f"""
WITH {DOCUMENTS_CTE},
totals AS (SELECT player_id AS id, {_range_total_sql("total_points", 5, 15)} AS points FROM documents)
SELECT (row_number() OVER (ORDER BY points DESC, id))::INT AS rank, id,
    first_name || ' ' || second_name AS name, points::BIGINT AS total_points
FROM totals LEFT JOIN players USING (id) WHERE points IS NOT NULL QUALIFY rank <= 5
"""

MINUTES_THRESHOLD_COUNTS = f"""
WITH {catalogue_cte("max")}
SELECT threshold::INT AS threshold, count(id) AS selected
FROM range(0, 3421, 30) t(threshold) LEFT JOIN catalogue ON minutes > threshold GROUP BY threshold
"""

PLAYER_SEASON_TOTALS = f"WITH {_TOTALS_CTE} SELECT * EXCLUDE (errors) FROM totals"

_ROUND_COLUMNS = [
    f"(sum(total_points) FILTER (round = {n}))::BIGINT AS round_{n}"
    for n in range(1, 39)
]

POINTS_BY_ROUND_MATRIX = f"""
WITH {MATCHES_CTE} SELECT element, {", ".join(_ROUND_COLUMNS)} FROM matches GROUP BY element
"""

ERROR_LEADERS = f"""
WITH {_TOTALS_CTE}
SELECT (row_number() OVER (ORDER BY errors DESC, element))::INT AS rank, element, errors
FROM totals WHERE errors IS NOT NULL QUALIFY rank <= 5
"""

PER_MINUTE_LEADERS = f"""
WITH {_TOTALS_CTE},
rates AS (
    SELECT *, total / nullif(minutes, 0) AS rate FROM (
        SELECT element, minutes, unnest(['tackled', 'dribbles']) AS metric,
            unnest([tackled, dribbles]) AS total
        FROM totals
    )
)
SELECT metric,
    (row_number() OVER (PARTITION BY metric ORDER BY rate DESC NULLS LAST, element))::INT AS rank,
    element, total, minutes, rate
FROM rates QUALIFY rank <= if(metric = 'tackled', 5, 8)
"""

PASS_COMPLETION_RANKING = f"""
WITH {_TOTALS_CTE}
SELECT element, row_number() OVER (ORDER BY attempted_passes DESC, element) AS rank,
    attempted_passes AS attempted, completed_passes / attempted_passes AS completion
FROM totals WHERE attempted_passes <> 0 AND completed_passes IS NOT NULL
"""

METRIC_FIT_LINES = f"""
WITH {_TOTALS_CTE},
points AS (
    SELECT 'errors' AS pair, clearances_blocks_interceptions AS x, errors AS y FROM totals
    UNION ALL SELECT 'tackled', dribbles, tackled FROM totals
    UNION ALL SELECT 'passes', attempted_passes, completed_passes FROM totals
    UNION ALL
    SELECT 'completion', attempted_passes, completed_passes / nullif(attempted_passes, 0)
    FROM totals
)
SELECT pair, count(x) AS players,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1, if(count(DISTINCT y) > 1, regr_r2(y, x), 1), NULL) AS r2
FROM (SELECT unnest(['errors', 'tackled', 'passes', 'completion']) AS pair)
LEFT JOIN (SELECT * FROM points WHERE x + y IS NOT NULL) USING (pair) GROUP BY pair
"""

SQUAD_NUMBER_PAIR_SUMMARY = f"""
WITH {catalogue_cte("min")}
SELECT squad_number, count(*) AS players, avg(assists) AS mean_assists,
    avg(goals_scored) AS mean_goals, var_samp(assists) AS var_assists,
    var_samp(goals_scored) AS var_goals, covar_samp(assists, goals_scored) AS covariance,
    covariance / nullif(sqrt(var_assists * var_goals), 0) AS correlation
FROM catalogue WHERE minutes > 0 AND squad_number + assists + goals_scored IS NOT NULL
GROUP BY squad_number
"""

LOG_TARGET_HISTOGRAM = f"""
WITH {ENTRIES_CTE},
logs AS (
    SELECT ln(target + 3) AS value FROM entries
    WHERE target > -3 AND target_minutes > 60 AND gameweek BETWEEN 10 AND 35
),
extent AS (
    SELECT if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS bottom,
        (max(value) + margin - bottom) / 10 AS width
    FROM logs HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, bottom + (bin - 1) * width AS low, bottom + bin * width AS high
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM extent)
)
SELECT bin, low, high, count(value) AS entries
FROM bins LEFT JOIN logs ON value >= low - 1e-9 AND (value < high - 1e-9 OR bin = 10) GROUP BY ALL
"""
