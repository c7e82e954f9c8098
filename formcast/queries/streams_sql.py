"""DuckDB SQL batch queries that reproduce the final results of :mod:`formcast.queries.streams`."""

from formcast.queries.inputs_sql import (
    CLUBS_CTE,
    DOCUMENTS_CTE,
    ENTRIES_CTE,
    HISTORY_SUMMARY,
    MATCHES_CTE,
    LATEST_CATALOGUE_ENTRIES_CTE,
    NUMBERED_ENTRIES_CTE,
    RESPONSES_CTE,
    SHRINKAGE_CTE,
    UPSERTED_DOCUMENTS_CTE,
    json_integer,
)

INCREMENTAL_REFRESH = f"""
WITH {UPSERTED_DOCUMENTS_CTE}, {NUMBERED_ENTRIES_CTE}, {CLUBS_CTE}
SELECT id, gameweek, e.total_points::DOUBLE AS total_points, target::DOUBLE AS target,
    m AS total_points_mean_all, prior_rate AS total_points_team_mean
FROM entries e LEFT JOIN clubs USING (team_code, gameweek)
"""

_LATEST_MATCH_AGGREGATES = (
    "count(gameweek) AS matches, last(m ORDER BY gameweek) AS latest"
)

REFRESHED_PLAYERS = f"""
WITH stored AS (WITH {ENTRIES_CTE} SELECT id AS player_id, {_LATEST_MATCH_AGGREGATES} FROM entries GROUP BY ALL),
refreshed AS (
    WITH {UPSERTED_DOCUMENTS_CTE}, {NUMBERED_ENTRIES_CTE}
    SELECT player_id, fetch_id, {_LATEST_MATCH_AGGREGATES}
    FROM documents LEFT JOIN entries ON id = player_id WHERE fetched GROUP BY ALL
)
SELECT player_id, fetch_id, coalesce(s.matches, 0) AS matches_before, r.matches,
    s.latest AS latest_before, r.latest
FROM refreshed r LEFT JOIN stored s USING (player_id)
"""

STREAM_DOCUMENT_UPSERT = f"""
WITH {DOCUMENTS_CTE} SELECT player_id, doc_id, retrieval_date, {HISTORY_SUMMARY} FROM documents
"""

STREAM_CATALOGUE_UPSERT = f"""
WITH {LATEST_CATALOGUE_ENTRIES_CTE}
SELECT collection, id, fetch_id, retrieval_date,
    {json_integer("entry", "total_points")} AS total_points
FROM winners
"""

STREAM_SNAPSHOT_LOG = f"""
WITH {RESPONSES_CTE}
SELECT retrieval_date::DATE AS retrieval_day, player_id, count(*) AS documents,
    sum(len(history))::BIGINT AS entries, max(retrieval_date) AS last_retrieval
FROM responses GROUP BY ALL
"""

STREAM_PLAYER_TOTALS = f"""
WITH {MATCHES_CTE}
SELECT element, count(*) AS matches, sum(minutes)::BIGINT AS minutes,
    sum(total_points)::BIGINT AS total_points, sum(goals_scored)::BIGINT AS goals_scored,
    sum(assists)::BIGINT AS assists
FROM matches GROUP BY element
"""

STREAM_TEAM_TOTALS = f"""
WITH {ENTRIES_CTE}, {CLUBS_CTE} SELECT team_code, gameweek, entries, appearances, total_points FROM clubs
"""

STREAM_FORECAST = f"""
WITH {ENTRIES_CTE}, {RESPONSES_CTE},
train AS (SELECT *, 0 AS fold FROM entries WHERE target IS NOT NULL AND target_minutes > 60),
test AS (SELECT * FROM train WHERE false),
{SHRINKAGE_CTE},
closing AS (
    SELECT player_id, fetch_id, len([e FOR e IN history IF e.minutes > 0]) AS n,
        if(history[-1].total_points IS NULL, NULL, list_sum([e.total_points FOR e IN history]))
            / (n + 1) AS m,
        (SELECT k FROM trials WHERE prior = 'global' AND chosen) AS k,
        (SELECT avg(target) FROM train) AS p
    FROM responses
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY retrieval_date DESC, fetch_id DESC
    ) = 1
)
SELECT player_id, fetch_id, (n * m + k * p) / (n + k) AS prediction FROM closing
"""
