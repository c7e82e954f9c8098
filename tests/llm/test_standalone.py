"""Test that corpus queries run on workers that cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import inspect, sys
from functools import partial
from importlib.util import find_spec

root, tables, shared = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from formcast.llm import queries
from formcast.session import run_together, start_session

settings = {"spark.sql.shuffle.partitions": 2, "spark.driver.memory": "3g"}
settings["spark.driver.extraJavaOptions"] = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
spark = start_session("local[*]", settings | {"spark.checkpoint.dir": shared})
assert spark.sparkContext.parallelize([0], 1).map(lambda _: find_spec("formcast")).first() is None

def run(query):
    assert query(spark, tables).collect(), query

def needed(function):
    return [p.name for p in inspect.signature(function).parameters.values() if p.default is p.empty]

public = [f for name, f in inspect.getmembers(queries, inspect.isfunction) if name[0] != "_"]
chosen = [function for function in public if needed(function) == ["spark", "tables"]]
run_together(spark, [partial(run, query) for query in (corpus_pipeline.run, *chosen)], at_once=4)
print(len(chosen))
"""


def test_queries_and_pipeline_run_outside_repository(season_tables, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        Path(__file__).parents[2],
        season_tables,
        tmp_path,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, text=True
    )
    assert result.stdout.split() == ["12"], result.stderr[-3000:]
