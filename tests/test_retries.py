"""Dense ids survive task failures and retries."""

from __future__ import annotations

import os
import subprocess
import sys


def test_row_ids_dense_when_tasks_fail_and_retry():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    result = subprocess.run(
        [sys.executable, os.path.join(root, "tests", "retry_probe.py")],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
