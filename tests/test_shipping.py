"""Python task code travels with the task: workers need not import this package.

A separate process starts Spark from an empty folder, without the package on the
workers' path, and runs the two operators whose tasks run Python.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    f"""
    import sys
    sys.path.insert(0, {REPO!r})
    from cinelake.session import local_session
    from cinelake.operators import fetching, models
    spark = local_session(cores=2, shuffle_partitions=2)
    spark.sparkContext.setLogLevel("ERROR")
    ratings = spark.createDataFrame(
        [(i, u, float(1 + (i * u) % 5), None) for i in range(1, 9) for u in range(1, 9)],
        "item_id bigint, user_id bigint, rating double, rated_at timestamp",
    )
    print("similar", models.similar_items(ratings, movies_per_block=3, users_per_tile=4).count())
    pages = spark.createDataFrame([(1, 3, p) for p in (1, 2, 3)], "start_page bigint, end_page bigint, page_number bigint")
    def fetch(row, attempt):
        return 200, "{{}}"
    print("fetched", fetching.fetch_pages(pages, fetch, wait_seconds=0).count())
    """
)


def test_python_tasks_run_without_the_package_on_the_workers(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-3000:]
    assert "similar 56" in done.stdout  # 8 movies, each with its 7 others
    assert "fetched 3" in done.stdout
