"""A stream goes on where an earlier application stopped."""

import datetime as dt
import os
import subprocess
import sys

from airshed import schema as S

START = """
import sys
from airshed.session import local_session
from airshed.streaming import answers as st
spark = local_session(2, 2)
"""
REJECTS = START + """
rejects = st.read_rejects(spark, st.run_rejects(spark, sys.argv[1]))
print("found", rejects.count(), rejects.select("request_id").distinct().count())
"""
LATEST = START + """
latest = st.read_latest(spark, st.run_latest_answers(spark, sys.argv[1])).orderBy("date").collect()
print("found", *[n for r in latest for n in (r["request_id"], r["n_answers"])])
"""


def run(script, source, shared):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    submit = f"--conf spark.checkpoint.dir={shared} --conf spark.ui.enabled=false pyspark-shell"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submit, "PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}"}
    done = subprocess.run([sys.executable, "-c", script, source], env=env, capture_output=True, text=True, timeout=300)
    assert "found" in done.stdout, done.stderr[-2000:]
    return tuple(map(int, done.stdout.split("found")[1].split()))


def test_rejects_are_written_once_over_two_applications(spark, smallest, tmp_path):
    answers = spark.read.parquet(os.path.join(smallest, "aqi_responses.parquet"))
    failed = answers.where("status >= 400").orderBy("request_id").limit(6).collect()
    land = lambda name, rows: spark.createDataFrame(rows, answers.schema).coalesce(1).write.parquet(str(tmp_path / "landing" / name))
    land("a", failed[:2])
    source, shared = str(tmp_path / "landing" / "*"), str(tmp_path / "shared")
    assert run(REJECTS, source, shared) == (2, 2)
    land("b", failed[2:])
    assert run(REJECTS, source, shared) == (len(failed), len(failed))


def test_latest_answers_count_on_over_two_applications(spark, tmp_path):
    """Made-up answers: the second application gets a later answer, an older one and one for a new day."""
    at = lambda minute: dt.datetime(2025, 12, 1, 8, minute)
    answer = lambda request, day, minute: (request, 10, dt.date(2025, 11, day), at(minute), 200, "[]", None)
    columns = ["request_id", "cbsa_code", "date", "fetched_at", "status", "body", "error"]

    def land(name, rows):
        held = [tuple(dict(zip(columns, r))[f.name] for f in S.RESPONSES.fields) for r in rows]
        spark.createDataFrame(held, S.RESPONSES).coalesce(1).write.parquet(str(tmp_path / "landing" / name))

    source, shared = str(tmp_path / "landing" / "*"), str(tmp_path / "shared")
    land("a", [answer(1, 1, 30), answer(2, 2, 10)])
    assert run(LATEST, source, shared) == (1, 1, 2, 1)
    land("b", [answer(3, 1, 5), answer(4, 2, 20), answer(5, 3, 0)])
    assert run(LATEST, source, shared) == (1, 2, 4, 2, 5, 1)
    assert run(LATEST, source, shared) == (1, 2, 4, 2, 5, 1)
