"""Input row builders. All names, scores and malformed responses are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from formcast.schemas import INPUT_TABLES

NAMES = [
    "Ansel",
    "Ansel",
    None,
    "",
    " padded ",
    'comma, "quote"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "Zoë 李 🙂",
    "null",
    "#hash",
]

MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>closed</html>",
    '"closed"',
    "[]",
    '{"history": [{"round": 1',
    '{"history": [], "elements": []} and more',
    '{"history": [], "elements": []}{"history": []}',
    '{"history": "[]", "elements": "[]"}',
    '{"history": null, "elements": {"id": 1}, "nested": {"history": []}}',
    "{}",
]


def day(number: float) -> datetime:
    """Return a retrieval timestamp ``number`` days after the base date."""
    return datetime(2026, 3, 1) + timedelta(days=number)


def make_match_entry(
    number: int | None, minutes: int | None, points: int | None, **fields
) -> dict:
    """Build a match history entry for round ``number``."""
    return {"round": number, "minutes": minutes, "total_points": points, **fields}


def make_document(
    doc_id: int, player_id: int, day_offset: float, history: list | None
) -> dict:
    return {
        "doc_id": doc_id,
        "player_id": player_id,
        "retrieval_date": day(day_offset),
        "history": history,
    }


def make_player_fetch(
    fetch_id: int, player_id: int, day_offset: float, body: list | str | None
) -> dict:
    """Build a player fetch row from a history list or a raw response body."""
    text = (
        json.dumps({"history": body}, default=_format_iso_timestamp)
        if isinstance(body, list)
        else body
    )
    return {
        "fetch_id": fetch_id,
        "player_id": player_id,
        "retrieval_date": day(day_offset),
        "body": text,
    }


def make_catalogue_fetch(
    fetch_id: int, day_offset: float, body: dict | str | None
) -> dict:
    """Build a catalogue fetch row from a payload dict or a raw response body."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"fetch_id": fetch_id, "retrieval_date": day(day_offset), "body": text}


def _format_iso_timestamp(moment: datetime) -> str:
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


class _LeagueGenerator:
    """Generate a random season where points depend on skill and venue and any value may be null."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.ids = [*range(1, 37), -4, 2**40]
        self.skill = {player_id: self.draw.uniform(0, 8) for player_id in self.ids}

    def maybe(self, value, null_rate: float = 0.02):
        return None if self.draw.random() < null_rate else value

    def entry(self, player_id: int, number: int) -> dict:
        rng = self.draw
        minutes = rng.choice([0, 25, 60, 61, 75, 90, 90, 90, 90])
        is_home = rng.random() < 0.5
        points = (
            round(rng.gauss(self.skill[player_id] + 2 * is_home, 1.5)) if minutes else 0
        )
        count_fields = (
            "goals_scored assists dribbles tackled attempted_passes completed_passes selected"
            " clearances_blocks_interceptions errors_leading_to_goal errors_leading_to_goal_attempt"
        )
        values = make_match_entry(
            number,
            minutes,
            points,
            was_home=is_home,
            opponent_team=rng.randint(1, 5),
            fixture=number * 10,
            transfers_balance=rng.randint(-9, 9),
            kickoff_time=datetime(2025, 8, 2, 14, 30, tzinfo=UTC)
            + timedelta(weeks=number),
            ict_index=rng.choice([0.0, 1.5, 7.3, 1e-7, float("nan")]),
            **{
                name: rng.randint(0, 3) if player_id % 7 else None
                for name in count_fields.split()
            },
        )
        return {name: self.maybe(value) for name, value in values.items()}

    def history(self, player_id: int) -> list | None:
        edge_cases = {
            3: None,
            4: [],
            5: [make_match_entry(None, 90, 4), make_match_entry(None, 90, 2)],
            6: [None],
        }
        if player_id in edge_cases:
            return edge_cases[player_id]
        first = self.draw.choice([1, 1, 1, 2, 14])
        last = self.draw.choice([38, 38, 38, 38, 33])
        rounds = [first, *(n + (n % 9 == 0) for n in range(first + 1, last + 1))]
        entries = [self.maybe(self.entry(player_id, number), 0.01) for number in rounds]
        return [{**self.entry(player_id, first), "round": first}, *entries[1:]]

    def listing(self, player_id: int) -> dict:
        rng = self.draw
        count_fields = ["total_points", "now_cost", "assists", "goals_scored"]
        values = {
            "team_code": rng.choice([2, 2, 2, 5, 9, 14, 30, 77]),
            "element_type": rng.randint(1, 4),
            "squad_number": rng.randint(1, 12),
            "minutes": rng.choice([0, 1, 2, 30, 900, 901, 3420, 5000]),
            "form": rng.choice([0.0, 2.5, -1.25]),
            "selected_by_percent": 0.1,
            "in_dreamteam": rng.random() < 0.2,
            **{
                name: rng.choice(NAMES)
                for name in ("web_name", "first_name", "second_name")
            },
            **{name: rng.randint(0, 2) for name in count_fields},
        }
        return {
            "id": player_id,
            **{name: self.maybe(value, 0.08) for name, value in values.items()},
        }

    def listings(self) -> list:
        player_ids = self.draw.choices(
            [*self.ids, 500, None], k=self.draw.choice([0, 9, 25])
        )
        return [self.maybe(self.listing(player_id)) for player_id in player_ids]

    def polled(self, count: int) -> list[int]:
        """Return player IDs to fetch, skewed so that a third are the same ID."""
        return [1 if n % 3 == 0 else self.draw.choice(self.ids) for n in range(count)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.draw.sample(rows, len(rows) // 5)
        return self.draw.sample(rows, len(rows))


def _to_response_entries(entries: list | None, float_field: str) -> list:
    """Convert entries to the response format: stringify ``float_field`` and add unknown fields."""
    unknown_fields = {"notes": {"id": 0, "minutes": 5}, "Minutes": 7}
    return [
        entry
        and {
            **entry,
            **unknown_fields,
            float_field: str(entry.get(float_field)).replace("nan", "n/a"),
        }
        for entry in entries or []
    ]


def make_edge_case_league(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for every input table, including nulls, duplicates and malformed responses."""
    generator = _LeagueGenerator(seed)
    rng, player_ids = generator.draw, generator.ids
    fixtures = [[{"opponent": 2, "is_home": True}], [], None, [None]]
    fixtures.append(
        [{"opponent": 1, "is_home": False}, {"opponent": 40, "is_home": None}]
    )
    teams = [
        {
            "id": i + 1,
            "code": code,
            "name": NAMES[i + 1],
            "current_event_fixture": fixtures[i - 1],
            "next_event_fixture": fixtures[i],
        }
        for i, code in enumerate([2, 5, 9, 14, 30])
    ]
    documents = [
        make_document(
            doc_id,
            player_id,
            rng.choice([0, 0.999, 1, 2]),
            generator.history(player_id),
        )
        for doc_id, player_id in enumerate(
            [p for p in player_ids + generator.polled(45) if p != 8]
        )
    ]
    matches = [
        {
            **(entry or {}),
            "element": player_id,
            "pos": pos,
            "retrieval_date": day(day_offset),
        }
        for day_offset, player_id in enumerate(player_ids + generator.polled(24))
        for pos, entry in enumerate(generator.history(player_id) or [])
        if rng.random() > 0.05
    ]
    snapshots = [
        {
            "snapshot_id": snapshot_id,
            "retrieval_date": day(snapshot_id % 3),
            "elements": generator.maybe(generator.listings(), 0.1),
            "teams": generator.maybe(teams, 0.5),
        }
        for snapshot_id in range(18)
    ]
    player_bodies = [
        *(
            (p, _to_response_entries(generator.history(p), "ict_index"))
            for p in [8, *generator.polled(24)]
        ),
        *((2, body) for body in MALFORMED_BODIES),
        (
            9,
            '{"history": [7, "x", [1], {"round": 2, "minutes": "90", "total_points": 1.5}, {}]}',
        ),
    ]
    player_fetches = [
        make_player_fetch(n, p, rng.randint(0, 3), body)
        for n, (p, body) in enumerate(player_bodies)
    ]
    invalid_entries = [
        {"id": "7"},
        {"id": 1.5},
        {"id": 2**64},
        {"ID": 3},
        "recount",
        [{"id": 1}],
        {},
    ]
    catalogue_bodies = [
        *(
            {"elements": _to_response_entries(generator.listings(), "form"), "round": 3}
            for _ in range(9)
        ),
        {
            "elements": [*invalid_entries, {"id": 2, "total_points": "3"}],
            "teams": teams[:2],
        },
        {
            "elements": [
                {"id": 501, "total_points": 3.0, "form": "inf", "web_name": {"a": 1}}
            ]
        },
        {"round-list": [{"id": 1, "name": "a"}, {"id": 1, "name": "b"}], "phases": []},
        {
            "": [{"id": 1}],
            "a/b=c": [{"id": 1}],
            "Elements": [{"id": 1, "name": "upper case"}],
        },
        *MALFORMED_BODIES,
    ]
    catalogue_fetches = [
        make_catalogue_fetch(n, rng.randint(0, 2), body)
        for n, body in enumerate(catalogue_bodies)
    ]
    return {
        "teams": teams,
        "players": [
            generator.listing(player_id)
            for player_id in [*player_ids, 99]
            if player_id != 10
        ],
        "player_data": rng.sample(documents, len(documents)),
        "match_history": generator.with_copies(matches),
        "player_details": snapshots,
        "player_fetches": generator.with_copies(player_fetches),
        "catalogue_fetches": generator.with_copies(catalogue_fetches),
    }
