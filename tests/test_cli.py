"""The command line runs a job end to end in its own process and refuses to overwrite."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

from centwise.__main__ import main

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run(
        [sys.executable, "-m", "centwise", *args], cwd=REPO, env=env, capture_output=True, text=True, timeout=600
    )


def test_bonus_job_writes_once(data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="centwise-cli-"), "bonus")
    tables = os.path.join(data_root, "sf0.001")
    first = run("bonus", "--tables", tables, "--out", out, "--significant-digits", "2")
    assert first.returncode == 0, first.stderr[-2000:]
    table = pq.read_table(out)
    assert table.num_rows == pq.read_metadata(os.path.join(tables, "employees.parquet")).num_rows
    assert table.column_names == ["emp_id", "name", "bonus"]
    again = run("bonus", "--tables", tables, "--out", out)
    assert again.returncode != 0


def test_hourly_counts_need_files():
    with pytest.raises(SystemExit):
        main(["words-stream", "--socket", "localhost:9999", "--hourly", "--out", "unused"])
