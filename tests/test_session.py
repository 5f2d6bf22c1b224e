"""The checkpoint-folder rule: the session's setting wins; only a local session
without one gets a scratch folder; a cluster session without one is refused."""

from __future__ import annotations

import pytest

from trendlens.session import checkpoint_root


class _Conf:
    def __init__(self, values: dict[str, str]):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Context:
    def __init__(self, master: str, conf: dict[str, str], checkpoint_dir: str | None = None):
        self.master = master
        self._conf = _Conf(conf)
        self._dir = checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, context: _Context):
        self.sparkContext = context


def test_setting_is_used():
    s = _Session(_Context("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/ck/"}))
    assert checkpoint_root(s) == "hdfs://shared/ck"


def test_local_session_without_setting_gets_one_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    s = _Session(_Context("local[4]", {}))
    first = checkpoint_root(s)
    assert first.startswith(str(tmp_path))
    assert checkpoint_root(s) == first


def test_cluster_session_without_setting_is_refused():
    s = _Session(_Context("yarn", {}))
    with pytest.raises(RuntimeError):
        checkpoint_root(s)
