"""Test that backfills use only data available by each week's end, against a pure-Python reference."""

import random
from datetime import timedelta
from statistics import mean

import pytest

from formcast.ml.shrinkage import PRIOR_WEIGHTS
from formcast.plans.backfill import backfill_forecasts, read_backfill
from tests.comparing import collect_sorted_rows
from tests.league import make_document, make_match_entry, table

PLAYERS = [
    {"id": n, "team_code": n % 3 or None, "element_type": n % 2} for n in range(7)
]
GROUPS = {"global": None, "team": "team_code", "position": "element_type"}


def friday(doc):
    date = doc["retrieval_date"].date()
    return date - timedelta(days=(date.weekday() - 4) % 7)


def iter_current_entries(log):
    """Yield (player, gameweek, appearances, rate, points, target) from each player's latest history."""
    sorted_docs = sorted(log, key=lambda doc: (doc["retrieval_date"], doc["doc_id"]))
    for player, history in {
        doc["player_id"]: doc["history"] or [] for doc in sorted_docs
    }.items():
        for index, (entry, next_entry) in enumerate(
            zip(history, [*history[1:], make_match_entry(0, 0, 0)])
        ):
            n = sum(past_entry["minutes"] > 0 for past_entry in history[: index + 1])
            total = sum(
                past_entry["total_points"] or 0 for past_entry in history[: index + 1]
            )
            points = entry["total_points"]
            target = next_entry["total_points"] if next_entry["minutes"] > 60 else None
            yield player, index + 1, n, (
                None if points is None else total / (n + 1)
            ), points, target


def fit_reference_model(train_rows, group_column):
    get_group = {row["id"]: row.get(group_column) for row in PLAYERS}.get

    def predict(k, player, n, rate):
        group_targets = [
            row[-1]
            for row in train_rows
            if get_group(row[0]) == get_group(player) is not None
        ]
        prior = mean(group_targets or [row[-1] for row in train_rows])
        return None if rate is None else (n * rate + k * prior) / (n + k)

    def sum_squared_errors(k):
        return sum(
            (predict(k, p, n, m) - y) ** 2
            for p, _, n, m, _, y in train_rows
            if m is not None
        )

    best_weight = min(PRIOR_WEIGHTS, key=lambda k: round(sum_squared_errors(k), 9))
    return lambda *row: predict(best_weight, *row)


def expected_rows(log):
    actual_points = {
        (player, week): points
        for player, week, *_, points, _ in iter_current_entries(log)
    }
    for run_date in {friday(doc) for doc in log}:
        entries = list(
            iter_current_entries([doc for doc in log if friday(doc) <= run_date])
        )
        if train_rows := [row for row in entries if row[-1] is not None]:
            latest_week = max(row[1] for row in entries)
            models = {
                f"bayes_{name}_prior": fit_reference_model(train_rows, key)
                for name, key in GROUPS.items()
            }
            for name, predict in {
                **models,
                "simple_mean": lambda player, n, rate: rate,
            }.items():
                for player, _, n, rate, *_ in (
                    row for row in entries if row[1] == latest_week
                ):
                    actual = actual_points.get((player, latest_week + 1))
                    yield (run_date, name, player, latest_week, actual), predict(
                        player, n, rate
                    )


def stored_rows(store):
    columns = ["run_date", "model", "id", "gameweek", "actual", "prediction"]
    rows = collect_sorted_rows(read_backfill(store), *columns)
    assert len({row[:3] for row in rows}) == len(rows)
    return {row[:-1]: row[-1] for row in rows}


def test_backfill_is_point_in_time_correct_and_rerun_overwrites_only_its_dates(
    spark, store
):
    rng = random.Random(3)

    def generate_history(length):
        minutes = rng.choices([0, 60, 90, 90], k=length)
        outcomes = zip(minutes, rng.choices([None, *range(9)], k=length))
        return [
            make_match_entry(week, *outcome) for week, outcome in enumerate(outcomes, 1)
        ]

    log = [
        make_document(0, 1, 0, generate_history(1)),
        make_document(1, 2, 4.999, None),
    ]
    for doc_id in range(2, 40):
        day_offset = rng.choice([5, 11.999, 12, 13, 27, 30])
        log.append(
            make_document(
                doc_id,
                rng.randrange(9),
                day_offset,
                generate_history(int(day_offset) // 5 + 2),
            )
        )
    players = table(spark, "players", PLAYERS)
    backfill_forecasts(store, table(spark, "player_data", log), players)
    expected = dict(expected_rows(log))
    assert len({date for date, *_ in expected}) == 3
    assert stored_rows(store) == pytest.approx(expected)

    doc_without_target = make_document(50, 1, 12, generate_history(1))
    backfill_forecasts(
        store, table(spark, "player_data", [doc_without_target]), players
    )
    unaffected = {
        key: value
        for key, value in expected.items()
        if key[0] != friday(doc_without_target)
    }
    assert stored_rows(store) == pytest.approx(unaffected)
