"""The command-line entry runs a job and writes its result."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

ROOT = Path(__file__).resolve().parents[1]


def test_cli_writes_a_job_result(data_root):
    out = f"{tempfile.mkdtemp(prefix='tickline-test-')}/summary"
    env = {**os.environ, "PYTHONPATH": str(ROOT)}
    done = subprocess.run([sys.executable, "-m", "tickline", "symbol_list", f"{data_root}/sf0.001", out,
                           "--master", "local[2]"], env=env, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr.decode()[-2000:]
    assert pq.read_table(out).num_rows > 0
