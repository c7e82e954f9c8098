"""DuckDB SQL equivalents of the queries in :mod:`formcast.queries.ingest`."""

from formcast.queries.inputs_sql import (
    HISTORY_SUMMARY,
    LATEST_CATALOGUE_ENTRIES_CTE,
    RESPONSES_CTE,
    UPSERTED_DOCUMENTS_CTE,
    json_fraction,
    json_integer,
    json_scalar,
    parse_json_objects_sql,
)

INGEST_CATALOGUE = f"""
WITH {LATEST_CATALOGUE_ENTRIES_CTE},
stored AS (
    SELECT 'elements' AS collection, id, web_name AS name FROM players
    UNION ALL SELECT 'teams', id, name FROM teams
)
SELECT collection, id, fetch_id,
    CASE WHEN w.id IS NULL THEN 'kept' WHEN s.id IS NULL THEN 'inserted' ELSE 'replaced' END
        AS action,
    CASE WHEN w.id IS NULL THEN s.name
        WHEN collection = 'elements' THEN {json_scalar("entry", "web_name", "VARCHAR")}
        ELSE {json_scalar("entry", "name", "VARCHAR")} END AS name
FROM winners w FULL JOIN stored s USING (collection, id)
"""

INGEST_PLAYER_DOCUMENTS = f"""
WITH {UPSERTED_DOCUMENTS_CTE}
SELECT player_id,
    CASE WHEN NOT fetched THEN 'kept'
        WHEN player_id IN (SELECT player_id FROM player_data) THEN 'replaced'
        ELSE 'inserted' END AS action,
    retrieval_date, {HISTORY_SUMMARY},
    list_sum(list_transform(history, lambda e: e.ict_index)) AS ict_index
FROM documents
"""

_INTEGER_COLUMNS = [
    "element_type",
    "squad_number",
    "minutes",
    "total_points",
    "now_cost",
]

UPSERT_PLAYER_CATALOGUE = f"""
WITH {LATEST_CATALOGUE_ENTRIES_CTE}
SELECT id, team_code, web_name, {", ".join(_INTEGER_COLUMNS)}, form, selected_by_percent, in_dreamteam
FROM players WHERE id NOT IN (SELECT id FROM winners WHERE collection = 'elements')
UNION ALL
SELECT id, {json_integer("entry", "team_code")}, {json_scalar("entry", "web_name", "VARCHAR")},
    {", ".join(json_integer("entry", name) for name in _INTEGER_COLUMNS)},
    {json_fraction("entry", "form")}, {json_fraction("entry", "selected_by_percent")},
    {json_scalar("entry", "in_dreamteam", "BOOLEAN")}
FROM winners WHERE collection = 'elements'
"""

APPEND_PLAYER_SNAPSHOTS = f"""
WITH {RESPONSES_CTE}
SELECT year(retrieval_date)::INT AS year, month(retrieval_date)::INT AS month,
    day(retrieval_date)::INT AS day, count(*) AS documents, sum(fetched)::BIGINT AS appended,
    count(DISTINCT player_id) AS players, coalesce(sum(length), 0)::BIGINT AS entries
FROM (
    SELECT player_id, retrieval_date, 1 AS fetched, len(history) AS length FROM responses
    UNION ALL SELECT player_id, retrieval_date, 0, len(history) FROM player_data
)
GROUP BY ALL
"""

_HAS_LIST = "list_contains(json_type(doc, '$.*'), 'ARRAY')"

APPEND_CATALOGUE_SNAPSHOTS = f"""
SELECT retrieval_date, count(*) AS snapshots, sum(fetched)::BIGINT AS appended,
    coalesce(sum(len(points)), 0)::BIGINT AS element_entries,
    coalesce(sum(clubs), 0)::BIGINT AS team_entries, sum(list_sum(points))::BIGINT AS total_points
FROM (
    SELECT retrieval_date, 1 AS fetched, len(doc -> '$.teams[*]') AS clubs,
        [{json_integer("e", "total_points")} FOR e IN json_extract(doc, '$.elements[*]')] AS points
    FROM {parse_json_objects_sql("catalogue_fetches")} WHERE {_HAS_LIST}
    UNION ALL
    SELECT retrieval_date, 0, len(d.teams), list_transform(elements, lambda e: e.total_points)
    FROM player_details d
)
GROUP BY ALL
"""

REJECTED_FETCHES = f"""
SELECT source, fetch_id, player_id, retrieval_date,
    CASE WHEN regexp_full_match(coalesce(body, ''), '[ \\t\\r\\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_object' ELSE 'no_list' END AS reason,
    count(*) AS deliveries
FROM (
    SELECT 'player' AS source, *, json_type(doc, '$.history') = 'ARRAY' AS usable
    FROM {parse_json_objects_sql("player_fetches")}
    UNION ALL BY NAME
    SELECT 'catalogue' AS source, *, {_HAS_LIST} AS usable FROM {parse_json_objects_sql("catalogue_fetches")}
)
WHERE usable IS NOT TRUE GROUP BY ALL
"""

DOCUMENT_FIELD_COUNTS = f"""
WITH listed AS (
    SELECT 'history' AS collection, unnest(doc -> '$.history[*]') AS entry
    FROM (SELECT DISTINCT * FROM {parse_json_objects_sql("player_fetches")})
    UNION ALL
    SELECT 'elements', unnest(doc -> '$.elements[*]')
    FROM (SELECT DISTINCT * FROM {parse_json_objects_sql("catalogue_fetches")})
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY collection) AS total
    FROM listed WHERE json_type(entry) = 'OBJECT'
)
SELECT collection, field, count(*) AS entries, any_value(total) - count(*) AS missing
FROM (SELECT collection, total, unnest(list_distinct(json_keys(entry))) AS field FROM objects)
GROUP BY ALL
"""
