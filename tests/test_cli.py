"""The command line runs the daily outbox and a backfill end to end."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run([sys.executable, "-m", "vigil", *args], cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)


def test_daily_and_backfill_commands(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    outbox, hist = str(tmp_path / "outbox"), str(tmp_path / "hist")
    done = _run("daily", "--source", source, "--outbox", outbox, "--as-of", "2026-06-12", "--env", "TEST")
    assert done.returncode == 0, done.stderr[-2000:]
    kinds = {r.kind for r in spark.read.parquet(outbox).select("kind").distinct().collect()}
    assert kinds == {"digest", "rate_spike", "volume_spike"}
    subjects = [r.subject for r in spark.read.parquet(outbox).collect()]
    assert all(s.startswith("<TEST> ") for s in subjects)
    done = _run("backfill", "--source", source, "--output", hist, "--kind", "volume_report", "--first", "2026-06-10", "--last", "2026-06-12")
    assert done.returncode == 0, done.stderr[-2000:]
    days = {r.as_of for r in spark.read.parquet(os.path.join(hist, "kind=volume_report")).select("as_of").distinct().collect()}
    assert len(days) == 3
