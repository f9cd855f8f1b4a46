"""The corpus pipeline takes up an earlier run."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline
from tests.conftest import data_root


def test_a_stopped_run_goes_on_where_it_stopped(spark, monkeypatch):
    source, folder = os.path.join(data_root(), "odd"), tempfile.mkdtemp(prefix="corpus-")
    called, stages = [], corpus_pipeline.STAGES

    def noted(name, stage, fails):
        def run(*args):
            called.append(name)
            if fails:
                raise RuntimeError("stopped for the test")
            return stage(*args)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, s, n == "private_data") for n, s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, source, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, s, False) for n, s in stages])
    packed = corpus_pipeline.run(spark, source, folder)
    assert called == [n for n, _ in stages[:4]] + [n for n, _ in stages[3:]] and not packed.isEmpty()
