"""Shared-folder rules: the session setting wins; only local mode falls back."""

from __future__ import annotations

import os

import pytest

from marquee import runtime


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == runtime.CHECKPOINT_SETTING else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"


class _Session:
    def __init__(self, value, master):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_setting_wins():
    assert runtime.shared_dir(_Session("hdfs:///shared/ckpt", "yarn")) == "hdfs:///shared/ckpt"


def test_local_fallback_is_stable():
    s = _Session(None, "local[4]")
    first = runtime.shared_dir(s)
    assert os.path.isdir(first) and runtime.shared_dir(s) == first


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_dir(_Session(None, "yarn"))
