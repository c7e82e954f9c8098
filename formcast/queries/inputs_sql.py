"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB queries."""

from formcast.schemas import FEATURES

DOCUMENTS_CTE = """
documents AS (
    SELECT * FROM player_data
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY retrieval_date DESC, doc_id DESC) = 1
)"""

MATCHES_CTE = """
matches AS (
    SELECT * REPLACE (if(isnan(ict_index), NULL, ict_index) AS ict_index),
        if(minutes > 0, 1, 0) AS appearances
    FROM match_history
    QUALIFY row_number() OVER (PARTITION BY element, pos ORDER BY retrieval_date DESC) = 1
)"""

# Requires a preceding CTE named ``documents``.
NUMBERED_ENTRIES_CTE = """
unnested AS (
    SELECT player_id AS id, unnest(history) AS entry, unnest(range(len(history))) AS pos
    FROM documents
),
numbered AS (
    SELECT id, pos + min(entry.round) OVER (PARTITION BY id) AS gameweek,
        entry.minutes AS minutes, entry.total_points AS total_points, entry.was_home AS was_home,
        entry.opponent_team AS opponent_team, if(entry.minutes > 0, 1, 0) AS appearances
    FROM unnested
),
entries AS (
    SELECT e.*, p.team_code, p.web_name, p.element_type,
        lead(e.total_points) OVER career AS target,
        lead(e.minutes) OVER career AS target_minutes,
        lead(e.was_home) OVER career AS target_home,
        lead(e.opponent_team) OVER career AS target_team,
        (sum(e.appearances) OVER career)::DOUBLE AS n,
        if(e.total_points IS NULL, NULL, sum(e.total_points) OVER career) / (n + 1) AS m
    FROM numbered e LEFT JOIN players p ON p.id = e.id
    WHERE gameweek IS NOT NULL
    WINDOW career AS (PARTITION BY e.id ORDER BY gameweek)
)"""

ENTRIES_CTE = f"{DOCUMENTS_CTE}, {NUMBERED_ENTRIES_CTE}"

# Requires ``ENTRIES_CTE``.
FIXTURES_CTE = """
fixtures AS (
    SELECT e.* REPLACE (
        if(is_last, t.next_event_fixture[1].opponent, target_team) AS target_team,
        if(is_last, t.next_event_fixture[1].is_home, target_home) AS target_home
    )
    FROM (SELECT *, gameweek = max(gameweek) OVER () AS is_last FROM entries) e
    LEFT JOIN teams t ON t.code = e.team_code
)"""

# Requires ``ENTRIES_CTE``.
FOLDS_CTE = """
folds AS (SELECT unnest(range(12, 37, 4)) AS fold),
labelled AS (SELECT * FROM entries WHERE target IS NOT NULL AND target_minutes > 60),
train AS (SELECT * FROM folds JOIN labelled ON gameweek < fold),
test AS (SELECT * FROM folds JOIN labelled ON gameweek = fold)"""

# Requires preceding CTEs named ``train`` and ``test``, each with a ``fold`` column.
SHRINKAGE_CTE = """
keyed AS (
    SELECT *, unnest(['global', 'team', 'position']) AS prior,
        unnest([0, team_code, element_type]) AS group_key
    FROM (SELECT *, true AS trains FROM train UNION ALL SELECT *, false FROM test)
),
means AS (
    SELECT fold, prior, group_key, count(*) AS train_rows, avg(target) AS mean_target
    FROM keyed WHERE trains AND group_key IS NOT NULL GROUP BY ALL
),
primed AS (
    SELECT k.*, coalesce(g.mean_target, o.mean_target) AS p
    FROM keyed k
    JOIN means o ON o.fold = k.fold AND o.prior = 'global'
    LEFT JOIN means g ON g.fold = k.fold AND g.prior = k.prior AND g.group_key = k.group_key
),
trials AS (
    SELECT fold, prior, step::INT AS step, k,
        coalesce(sum(pow(if(n = 0, p + 0 * m, (n * m + k * p) / (n + k)) - target, 2)), 0) AS sse,
        row_number() OVER (PARTITION BY fold, prior ORDER BY round(sse, 9), k) = 1 AS chosen
    FROM (
        SELECT *, pow(10, 1 + step / 19) AS k
        FROM (SELECT *, unnest(range(20)) AS step FROM primed WHERE trains)
    )
    GROUP BY fold, prior, step, k
),
blended AS (
    SELECT fold, prior, id, gameweek, target, p, k, m, (n * m + k * p) / (n + k) AS prediction
    FROM primed JOIN trials USING (fold, prior) WHERE chosen AND NOT trains
)"""


def catalogue_cte(agg_func: str) -> str:
    """Build the ``catalogue`` CTE of players at the retrieval date selected by ``agg_func``."""
    return f"""
catalogue AS (
    SELECT snapshot_id, entry.* FROM (
        SELECT snapshot_id, unnest(elements) AS entry, unnest(range(len(elements))) AS place
        FROM player_details
        WHERE retrieval_date = (SELECT {agg_func}(retrieval_date) FROM player_details)
    )
    WHERE entry.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY snapshot_id DESC, place DESC) = 1
)"""


def group_rates_cte(cte_name: str, *group_keys: str) -> str:
    """Build a CTE of totals and rates per group and gameweek. Requires ``ENTRIES_CTE``."""
    keys_sql = ", ".join(group_keys)
    return f"""
{cte_name} AS (
    SELECT *,
        sum(total_points) OVER season / nullif(sum(appearances) OVER season, 0) AS prior_rate,
        if(count(*) OVER lately = 3, sum(total_points) OVER lately, NULL)
            / nullif(sum(appearances) OVER lately, 0) AS recent_rate
    FROM (
        SELECT {keys_sql}, gameweek, count(*) AS entries, sum(appearances)::BIGINT AS appearances,
            sum(total_points)::BIGINT AS total_points, sum(minutes)::BIGINT AS minutes
        FROM entries WHERE {" AND ".join(f"{key} IS NOT NULL" for key in group_keys)} GROUP BY ALL
    )
    WINDOW
        season AS (
            PARTITION BY {keys_sql} ORDER BY gameweek ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        lately AS (PARTITION BY {keys_sql} ORDER BY gameweek ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)"""


CLUBS_CTE = group_rates_cte("clubs", "team_code")
POSITIONS_CTE = group_rates_cte("positions", "team_code", "element_type")

METRICS = ("total_points", "minutes", "appearances")
SUMMED_COLUMNS = ("minutes", "total_points", "was_home", "opponent_team", "appearances")


def rolling_aggregate_sql(agg_func: str, column: str, span: int) -> str:
    """Build a rolling aggregate over the last ``span`` rows of the ``career`` window.

    The result is null unless the frame contains ``span`` non-null values.
    """
    frame = f"OVER (career ROWS {span - 1} PRECEDING)"
    return f"if(count({column}) {frame} = {span}, {agg_func}({column}) {frame}, NULL)"


def running_sum_sql(column: str) -> str:
    """Build a running sum over the ``career`` window; null where the current value is null."""
    return f"if({column} IS NULL, NULL, sum({column}::DOUBLE) OVER career)"


def ewma_cte(table: str, entity_col: str, step_col: str) -> str:
    """Build the ``weighted`` CTE of exponentially weighted moving averages.

    Each average is computed from its definition, over the current row and all earlier rows.
    """
    weight = f"pow(0.5, (a.{step_col} - b.{step_col}) / 10)"
    means = ", ".join(
        f"sum(b.{name} * {weight}) / sum({weight}) FILTER (b.{name} IS NOT NULL) AS {name}_ewma"
        for name in METRICS
    )
    return f"""
weighted AS (
    SELECT a.{entity_col}, a.{step_col}, {means}
    FROM {table} a JOIN {table} b ON a.{entity_col} = b.{entity_col} AND b.{step_col} <= a.{step_col}
    GROUP BY a.{entity_col}, a.{step_col}
)"""


def _shrunk_rate_sql(rate: str) -> str:
    return f"(n * coalesce({rate}, 3.5) + 105) / (n + 30)"


_ROLLING_METRIC_SPANS = [(name, span) for span in (3, 5, 10) for name in METRICS]
_PLAYER_FEATURES = ", ".join(
    [f"{running_sum_sql(name)} AS {name}_sum_all" for name in SUMMED_COLUMNS]
    + [f"{name}_sum_all / (n + 1) AS {name}_mean_all" for name in METRICS]
    + [
        f"{rolling_aggregate_sql('avg', c, span)} - {c}_mean_all AS {c}_mean{span}"
        for c, span in _ROLLING_METRIC_SPANS
    ]
    + [
        f"{rolling_aggregate_sql('stddev_samp', 'total_points', 5)} AS total_points_std10"
    ]
    + [f"weighted.{name}_ewma - {name}_mean_all AS {name}_ewma" for name in METRICS]
)


def features_cte(club_rates: str, position_rates: str) -> str:
    """Build the ``features`` CTE using the two named rate CTEs. Requires ``FIXTURES_CTE``."""
    columns = ", ".join(
        f"{f.name}::{f.dataType.simpleString()} AS {f.name}" for f in FEATURES
    )
    return f"""
{ewma_cte("entries", "id", "gameweek")},
own AS (
    SELECT fixtures.*, {_PLAYER_FEATURES} FROM fixtures JOIN weighted USING (id, gameweek)
    WINDOW career AS (PARTITION BY id ORDER BY gameweek)
),
features AS (
    SELECT {columns} FROM (
        SELECT own.*,
            c.prior_rate AS total_points_team_mean, c.recent_rate AS total_points_team_last3,
            p.prior_rate AS total_points_team_pos_mean,
            p.recent_rate AS total_points_team_pos_last3,
            {_shrunk_rate_sql("m")} AS bayes_global,
            {_shrunk_rate_sql("c.prior_rate")} - bayes_global AS bayes_team,
            {_shrunk_rate_sql("p.prior_rate")} - bayes_global AS bayes_team_pos
        FROM own
        LEFT JOIN {club_rates} c USING (team_code, gameweek)
        LEFT JOIN {position_rates} p USING (team_code, element_type, gameweek)
    )
)"""


FEATURE_ROWS_CTE = f"{ENTRIES_CTE}, {FIXTURES_CTE}, {CLUBS_CTE}, {POSITIONS_CTE}, {features_cte('clubs', 'positions')}"


def json_integer(json_col: str, key: str) -> str:
    """Build SQL to extract a JSON field; null unless it is an unquoted 64-bit integer."""
    is_integer = f"json_type({json_col}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast({json_col} ->> '$.{key}' AS BIGINT), NULL)"


def json_scalar(json_col: str, key: str, sql_type: str) -> str:
    """Build SQL to extract a JSON field; null unless it is a ``sql_type`` (VARCHAR or BOOLEAN)."""
    value = f"try_cast({json_col} ->> '$.{key}' AS {sql_type})"
    return f"if(json_type({json_col}, '$.{key}') = '{sql_type}', {value}, NULL)"


def json_fraction(json_col: str, key: str) -> str:
    """Build SQL to extract a JSON field; null unless it is a finite number, quoted or not."""
    number = f"try_cast({json_col} ->> '$.{key}' AS DOUBLE)"
    return f"if(isfinite({number}), {number}, NULL)"


def parse_json_objects_sql(table: str) -> str:
    """Build a subquery that parses each fetch body into ``doc``; null if not a JSON object."""
    return f"""(
        SELECT * EXCLUDE (parsed), if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
        FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS parsed FROM {table})
    )"""


RESPONSES_CTE = f"""
responses AS (
    SELECT fetch_id, player_id, retrieval_date, [{{
        'round': {json_integer("e", "round")},
        'minutes': {json_integer("e", "minutes")},
        'total_points': {json_integer("e", "total_points")},
        'opponent_team': {json_integer("e", "opponent_team")},
        'was_home': {json_scalar("e", "was_home", "BOOLEAN")},
        'ict_index': {json_fraction("e", "ict_index")}
    }} FOR e IN json_extract(doc, '$.history[*]')] AS history
    FROM {parse_json_objects_sql("player_fetches")} WHERE json_type(doc, '$.history') = 'ARRAY'
)"""

UPSERTED_DOCUMENTS_CTE = f"""
{RESPONSES_CTE},
documents AS (
    SELECT * FROM (
        SELECT true AS fetched, * FROM responses
        UNION ALL
        SELECT false, doc_id, player_id, retrieval_date, list_transform(history, lambda e: {{
            'round': e.round, 'minutes': e.minutes, 'total_points': e.total_points,
            'opponent_team': e.opponent_team, 'was_home': e.was_home,
            'ict_index': nullif(e.ict_index, 'NaN')
        }}) FROM player_data
    )
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY retrieval_date DESC, fetched DESC, fetch_id DESC
    ) = 1
)"""

LATEST_CATALOGUE_ENTRIES_CTE = f"""
members AS (
    SELECT fetch_id, retrieval_date, unnest(json_keys(doc)) AS collection,
        unnest(doc -> '$.*') AS member
    FROM {parse_json_objects_sql("catalogue_fetches")}
),
winners AS (
    SELECT *, {json_integer("entry", "id")} AS id FROM (
        SELECT fetch_id, retrieval_date, collection, unnest(member -> '$[*]') AS entry,
            unnest(range(json_array_length(member)::BIGINT)) AS place
        FROM members WHERE json_type(member) = 'ARRAY'
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collection, id ORDER BY retrieval_date DESC, fetch_id DESC, place DESC
    ) = 1
)"""

HISTORY_SUMMARY = """coalesce(len(history), 0) AS matches,
    list_sum(list_transform(history, lambda e: e.total_points))::BIGINT AS total_points"""
