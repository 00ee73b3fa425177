"""Work folders come from the session's checkpoint setting."""

from shoplens.session import checkpoint_root, scratch_path


def test_checkpoint_root_and_scratch_paths(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    assert configured and root == configured.rstrip("/")
    first, second = scratch_path(spark, "run"), scratch_path(spark, "run")
    assert first != second and first.startswith(root + "/shoplens-run-")
