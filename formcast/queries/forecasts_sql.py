"""DuckDB SQL equivalents of the exactly reproducible :mod:`formcast.queries.forecasts` queries."""

from formcast.queries.inputs_sql import (
    DOCUMENTS_CTE,
    ENTRIES_CTE,
    FIXTURES_CTE,
    SHRINKAGE_CTE,
)

FORECAST_INPUTS = f"""
WITH {ENTRIES_CTE}, {FIXTURES_CTE}
SELECT id, gameweek, web_name, team_code, target_team, target_home::INT AS target_home
FROM fixtures WHERE is_last
"""

UNFORECAST_PLAYERS = f"""
WITH {DOCUMENTS_CTE},
everyone AS (
    SELECT coalesce(p.id, player_id) AS id, p.id IS NOT NULL AS listed, doc_id,
        coalesce(len(history), 0) AS matches,
        len(history) - 1 + list_min([e.round FOR e IN history]) AS last_gameweek
    FROM players p FULL JOIN documents ON p.id = player_id
)
SELECT id, last_gameweek,
    CASE WHEN doc_id IS NULL THEN 'no_document' WHEN matches = 0 THEN 'no_matches'
        WHEN last_gameweek IS NULL THEN 'no_round' ELSE 'behind' END AS reason,
    listed
FROM everyone QUALIFY (last_gameweek = max(last_gameweek) OVER ()) IS NOT TRUE
"""

SAVED_MODEL_SCORING = f"""
WITH {ENTRIES_CTE},
dated AS (SELECT *, max(gameweek) OVER () AS fold FROM entries),
train AS (SELECT * FROM dated WHERE gameweek < fold AND target IS NOT NULL AND target_minutes > 60),
test AS (SELECT * FROM dated WHERE gameweek = fold),
{SHRINKAGE_CTE}
SELECT id, gameweek, p AS prior, k, prediction FROM blended WHERE blended.prior = 'team'
"""

PREDICTION_STORE_RERUN = f"""
WITH {ENTRIES_CTE}
SELECT 'simple_mean' AS model, gameweek, id, m AS prediction, if(gameweek = 37, 2, 1) AS run
FROM entries WHERE gameweek = 36 OR gameweek = 37 AND target IS NOT NULL AND target_minutes > 60
UNION ALL
SELECT 'bayes_global', gameweek, id, (n * coalesce(m, 3.5) + 105) / (n + 30), 1
FROM entries WHERE gameweek IN (36, 37)
"""

TOP_ACTUAL_SCORES = f"""
WITH {ENTRIES_CTE}
SELECT (row_number() OVER (ORDER BY target DESC, id))::INT AS rank, id, web_name, target AS score,
    m AS prediction
FROM entries WHERE gameweek = 37 AND target + m IS NOT NULL QUALIFY rank <= 10
"""
