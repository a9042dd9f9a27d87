"""The command line runs a named job and exports it without overwriting."""

import os
import subprocess
import sys
import tempfile

import pyspark

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "flightlake", *args], cwd=REPO, env=env,
                          capture_output=True, text=True, timeout=600)


def test_cli_lists_jobs():
    out = _run("--help")
    assert out.returncode == 0 and "top_regional_airline" in out.stdout


def test_cli_exports_csv_once(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="flightlake-cli-"), "top_airline")
    first = _run("top_airline", root, "--csv", target)
    assert first.returncode == 0, first.stderr[-2000:]
    parts = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert parts and open(os.path.join(target, parts[0])).readline().strip() == "snapshot_ts,name,icao,count"
    again = _run("top_airline", root, "--csv", target)
    assert again.returncode != 0


def test_submitted_settings_stay(tmp_path):
    script = tmp_path / "session.py"
    script.write_text("from flightlake.session import build_session\n"
                      "spark = build_session()\n"
                      "print('CAME UP', spark.sparkContext.master, spark.conf.get('spark.sql.shuffle.partitions'))\n")
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    out = subprocess.run([submit, "--master", "local[2]", "--conf", "spark.sql.shuffle.partitions=77",
                          "--conf", "spark.ui.enabled=false", str(script)],
                         env=dict(os.environ, PYTHONPATH=REPO, PYSPARK_PYTHON=sys.executable),
                         capture_output=True, text=True, timeout=600)
    assert "CAME UP local[2] 77" in out.stdout, out.stderr[-2000:]
