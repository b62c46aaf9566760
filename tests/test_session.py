"""Session helpers: tuned settings, the shared checkpoint folder and scratch paths."""

from tessera.session import build_session, checkpoint_root, scratch_path


def test_build_session_settings(spark):
    s = build_session()
    assert s.conf.get("spark.sql.adaptive.enabled") == "true"
    assert s.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert s.conf.get("spark.sql.session.timeZone") == "UTC"


def test_checkpoint_root_and_scratch(spark):
    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))
