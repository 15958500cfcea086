"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os

from gavel.session import checkpoint_root, local_path, new_run_dir


def test_run_folders_live_under_the_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    root = local_path(checkpoint_root(spark))
    assert root.startswith(configured)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    for path in (a, b):
        folder = local_path(path)
        assert folder.startswith(root) and os.path.isdir(folder) and not os.listdir(folder)


def test_local_paths():
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
    assert local_path("hdfs://nn/x") is None
