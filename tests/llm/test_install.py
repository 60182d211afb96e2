"""The operators run where only the driver has this library."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from clinlake.llm import queries
from clinlake.session import build_session
spark = build_session("local[4]", **{"spark.checkpoint.dir": sys.argv[3], "spark.sql.shuffle.partitions": "4"})
def missing(_):
    try:
        import clinlake
    except ModuleNotFoundError:
        return [True]
    return [False]
assert spark.sparkContext.parallelize([1], 1).mapPartitions(missing).collect() == [True], "tasks can import the library"
for name in ("secret_spans url_verdicts near_duplicate_groups document_languages token_round_trip token_file_index repeated_passages "
             "quality_scores benchmark_leaks quality_rules whitened_components embedding_clusters license_labels").split():
    getattr(queries, name)(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    print("ran", name)
"""


def test_queries_need_no_library_on_executors(tmp_path):
    root = str(Path(__file__).resolve().parents[2])
    others = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != Path(root)]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(others)}
    done = subprocess.run([sys.executable, "-c", JOB, root, f"{os.environ['TEST_DATA_DIR']}/sf0.001", str(tmp_path / "shared")],
                          cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900)
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.count("ran ") == 13
