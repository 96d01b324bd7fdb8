"""Test that the corpus jobs run without the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from spatecast.llm import queries
from spatecast.runtime import build_session, concurrently

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.default.parallelism": "2"})
jobs = [corpus_pipeline.run, lambda *given: queries.audit_digests(*[queries.corpus_table(*given, "documents")] * 2)]
jobs += [getattr(queries, name) for name in sys.argv[3:]]
assert all(concurrently(spark, *(lambda job=job: len(job(spark, sys.argv[2]).toArrow()) for job in jobs)))
"""
JOBS = """toxicity_scores conversation_digests document_classes token_records best_segmentations embedding_neighbours
    page_captures quality_verdicts packing_layout document_shards source_mix importance_sample""".split()


def test_corpus_jobs_run_without_package_on_executors(tiny_dir, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        Path(corpus_pipeline.__file__).parent,
        tiny_dir,
        *JOBS,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3000:]
