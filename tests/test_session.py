"""Where jobs put checkpoints and intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from cardwright.session import checkpoint_root, work_dir


def _session_without_checkpoint_dir(master: str):
    """A stand-in session whose context has no checkpoint folder and whose
    configuration names none."""
    none = SimpleNamespace(isDefined=lambda: False)
    sc = SimpleNamespace(getCheckpointDir=lambda: none)
    context = SimpleNamespace(master=master, _jsc=SimpleNamespace(sc=lambda: sc))
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))


def test_configured_checkpoint_folder_is_used(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert configured in checkpoint_root(spark)


def test_work_dirs_are_new_folders_under_the_checkpoint_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/job-")


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session_without_checkpoint_dir("yarn"))
