"""The shared working folder comes from the session's checkpoint setting."""

from tillroll.session import fresh_dir, shared_root


def test_shared_root_follows_the_checkpoint_setting(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second and first.startswith(root + "/job-")
