"""The shared work folder."""

from __future__ import annotations

from tradeflow.session import new_work_path, shared_root


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    a, b = new_work_path(spark, "job"), new_work_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
