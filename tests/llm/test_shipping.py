"""Executors need the third-party libraries, but not this package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
from pyspark.sql import SparkSession

spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", sys.argv[3] + "/shared").config("spark.sql.warehouse.dir", sys.argv[3] + "/warehouse")
         .getOrCreate())
found = spark.sparkContext.parallelize([0], 1).map(lambda _: __import__("importlib.util").util.find_spec("vitalake") is None)
assert found.first(), "workers can import the package"
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from vitalake.llm import (byte_pair, contamination, exact_copies, languages, middle_filling, near_copies, repeated_bytes,
                          repeated_lines, repeated_words, secrets, token_files, vector_codes, web_archives)
for job in (repeated_lines.line_dedup, contamination.benchmark_overlap, token_files.stored_token_ids, secrets.secret_spans,
            exact_copies.exact_copies, byte_pair.token_round_trip, repeated_words.substring_dedup, languages.language_id,
            near_copies.simhash_groups, repeated_bytes.suffix_dedup, middle_filling.fill_in_middle,
            vector_codes.compressed_vectors, web_archives.archived_pages, corpus_pipeline.run):
    assert job(spark, sys.argv[2]).count(), job
"""


def test_workers_without_the_package(sf0001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != ROOT]
    # Workers inherit this variable.
    run = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, os.path.abspath(sf0001), scratch], cwd=scratch,
                         env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)}, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
