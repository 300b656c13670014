"""The checkpoint folder rule: a private folder only in local mode, an error on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from marketlake.session import ensure_checkpoint_dir, new_run_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


def _session(master, values=None):
    ctx = SimpleNamespace(master=master, dir=None)
    ctx.getCheckpointDir = lambda: ctx.dir
    ctx.setCheckpointDir = lambda d: setattr(ctx, "dir", d)
    return SimpleNamespace(conf=_Conf(values or {}), sparkContext=ctx)


def test_a_cluster_without_a_checkpoint_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_session("yarn"))


def test_a_set_folder_is_used_as_given_on_a_cluster():
    s = _session("spark://host:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert ensure_checkpoint_dir(s) == "hdfs://nn/shared/ckpt"
    assert s.sparkContext.dir == "hdfs://nn/shared/ckpt/"
    run = new_run_dir(s, "job")
    assert run.startswith("hdfs://nn/shared/ckpt/job/") and run != new_run_dir(s, "job")


def test_local_mode_gets_a_private_folder_recorded_in_the_session():
    s = _session("local[2]")
    root = ensure_checkpoint_dir(s)
    assert root and s.conf.get("spark.checkpoint.dir") == root and ensure_checkpoint_dir(s) == root
