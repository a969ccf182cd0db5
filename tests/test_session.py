"""A local session without any setting can store things."""

import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from tessera.session import run_dir, shared_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
path = run_dir(spark, "x")
spark.range(3).checkpoint().write.parquet(path)
assert path.startswith(shared_dir(spark)) and spark.read.parquet(path).count() == 3
"""


def test_session_without_a_shared_folder_gets_its_own():
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
