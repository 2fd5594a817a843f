"""Where jobs put their tables."""

from __future__ import annotations

from cinelake.session import WAREHOUSE_CONF, ensure_checkpoint_dir, new_run_folder, warehouse_root


def test_warehouse_follows_the_settings(spark, scratch):
    checkpoint = ensure_checkpoint_dir(spark)
    assert checkpoint == spark.sparkContext.getCheckpointDir()
    assert warehouse_root(spark) == checkpoint.rstrip("/") + "/cinelake"
    spark.conf.set(WAREHOUSE_CONF, scratch + "/")
    try:
        assert warehouse_root(spark) == scratch
        first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
        assert first != second and first.startswith(scratch + "/job-")
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
