"""DuckDB SQL equivalents of the queries in :mod:`formcast.queries.snapshots`."""

from formcast.queries.inputs_sql import (
    DOCUMENTS_CTE,
    ENTRIES_CTE,
    HISTORY_SUMMARY,
    MATCHES_CTE,
    catalogue_cte,
)

LATEST_PLAYER_SNAPSHOTS = f"""
WITH {DOCUMENTS_CTE}
SELECT player_id, doc_id, retrieval_date, {HISTORY_SUMMARY}, versions
FROM documents
JOIN (SELECT player_id, count(*) AS versions FROM player_data GROUP BY ALL) USING (player_id)
"""

COMPACT_MATCH_HISTORY = f"""
WITH {MATCHES_CTE}
SELECT element, pos, retrieval_date, round, minutes, total_points, downloads, copies
FROM matches JOIN (
    SELECT element, pos, count(DISTINCT retrieval_date) AS downloads, count(*) AS copies
    FROM match_history GROUP BY ALL
) USING (element, pos)
"""

FLATTEN_HISTORY = f"""
WITH {DOCUMENTS_CTE}
SELECT player_id, pos::INT AS pos, e.round, e.fixture, e.kickoff_time, e.opponent_team, e.was_home,
    e.minutes, e.total_points, nullif(e.ict_index, 'NaN') AS ict_index
FROM (SELECT player_id, unnest(history) AS e, unnest(range(len(history))) AS pos FROM documents)
"""

SNAPSHOT_CHANGES = """
WITH scores AS (
    SELECT *, coalesce(list_transform(history, lambda e: e.total_points), []) AS points
    FROM player_data
),
paired AS (
    SELECT doc_id, player_id, points, lag(doc_id) OVER log AS previous_doc_id,
        coalesce(lag(points) OVER log, []) AS old
    FROM scores WINDOW log AS (PARTITION BY player_id ORDER BY retrieval_date, doc_id)
)
SELECT doc_id, player_id, previous_doc_id, len(points) - len(old) AS added,
    len(list_filter(list_zip(points, old, true), lambda pair: pair[1] IS DISTINCT FROM pair[2]))
        AS revised
FROM paired
"""

HISTORY_PAGE = f"""
WITH {ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY id, gameweek) - 1 AS row_index,
    id, gameweek, minutes, total_points, was_home, opponent_team
FROM entries QUALIFY row_index BETWEEN 400 AND 439
"""

FIRST_CATALOGUE_PLAYERS = f"""
WITH {catalogue_cte("min")}
SELECT id, snapshot_id, web_name, team_code, element_type, minutes, total_points, now_cost
FROM catalogue
"""

PLAYER_CATALOGUE_HISTORY = """
WITH listings AS (
    SELECT e.id, retrieval_date, e.team_code, e.element_type, e.now_cost
    FROM (
        SELECT snapshot_id, retrieval_date, unnest(elements) AS e,
            unnest(range(len(elements))) AS place
        FROM player_details
    )
    WHERE e.id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY e.id, retrieval_date ORDER BY snapshot_id DESC, place DESC) = 1
),
-- Within a period, a listing's place among the player's and among those of its values rise alike.
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieval_date) - row_number()
        OVER (PARTITION BY id, team_code, element_type, now_cost ORDER BY retrieval_date) AS island
    FROM listings
)
SELECT id, min(retrieval_date) AS valid_from,
    lead(min(retrieval_date)) OVER (PARTITION BY id ORDER BY min(retrieval_date)) AS valid_to,
    team_code, element_type, now_cost, count(*) AS runs
FROM islands GROUP BY id, team_code, element_type, now_cost, island
"""

CATALOGUE_AS_OF_MATCHES = f"""
SELECT player_id, pos, kickoff_time, total_points, team_code, element_type, now_cost
FROM ({FLATTEN_HISTORY}) LEFT JOIN ({PLAYER_CATALOGUE_HISTORY})
    ON id = player_id AND epoch_us(valid_from) <= epoch_us(kickoff_time)
QUALIFY row_number() OVER (PARTITION BY player_id, pos ORDER BY valid_from DESC) = 1
"""

CATALOGUES_WITH_ACTIVE_PLAYERS = """
SELECT snapshot_id, retrieval_date, len(elements) AS entries,
    list_transform(elements, lambda e: e.id) AS player_ids
FROM player_details WHERE list_max(list_transform(elements, lambda e: e.minutes)) > 1
"""

TEAM_FIXTURE_LOOKUP = """
SELECT id, code, name,
    current_event_fixture[1].opponent AS first_opponent,
    current_event_fixture[-1].opponent AS last_opponent,
    next_event_fixture[1].opponent AS next_opponent,
    next_event_fixture[1].is_home AS next_is_home
FROM teams
"""

PLAYERS_CSV_ROUND_TRIP = """
SELECT id, team_code, web_name, first_name, second_name, element_type, minutes, total_points,
    now_cost, form, in_dreamteam
FROM players
"""

HISTORY_CSV_ROUND_TRIP = f"""
WITH {MATCHES_CTE}
SELECT element, pos, round, kickoff_time, was_home, minutes, total_points, transfers_balance,
    ict_index
FROM matches
"""

PANEL_COMPLETE_ROWS = f"""
WITH {MATCHES_CTE}
SELECT * FROM (
    SELECT element, round, sum(minutes)::DOUBLE AS minutes,
        sum(total_points)::DOUBLE AS total_points, sum(dribbles)::DOUBLE AS dribbles,
        sum(ict_index) AS ict_index
    FROM matches WHERE round BETWEEN 10 AND 37 GROUP BY ALL
)
WHERE minutes + total_points + dribbles + ict_index IS NOT NULL
"""
