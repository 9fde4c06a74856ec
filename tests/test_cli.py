"""The command line runs the ingest, clean and marts jobs on CSV deliveries."""

import os
import shutil
import subprocess
import sys

from shelfwise.sources.warehouse import Warehouse
from tests.fixture_data import write_fixture

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run(
        [sys.executable, "-m", "shelfwise", *args, "--master", "local[2]"],
        capture_output=True, text=True, env=env, timeout=600,
    )


def test_jobs_from_the_command_line(spark, scratch):
    source = write_fixture(f"{scratch}/cli_source")
    warehouse = f"{scratch}/cli_warehouse"
    done = run_cli("ingest", "--source", source, "--format", "csv", "--warehouse", warehouse)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "demand_forecasting" in done.stdout and "10" in done.stdout
    done = run_cli("clean", "--source", source, "--format", "csv", "--warehouse", warehouse)
    assert done.returncode == 0, done.stderr[-2000:]
    # The fixture holds a row with an unparseable date, so a declared test fails and the job says so.
    done = run_cli("marts", "--warehouse", warehouse)
    assert done.returncode == 1
    assert "not_null.fct_demand_features.date" in done.stdout
    assert Warehouse(spark, warehouse).read("mart_product_store_overview").count() == 6
    assert os.path.isdir(f"{warehouse}/export/demand_forecasting_clean")
