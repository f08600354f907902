"""Repeated experiments: going on after a stop, and comparing designs. All rows are made up here."""

from __future__ import annotations

import pytest
from cohortstack.plans import stacking
from tests.test_learners import make

SCHEMA = "iteration int, score double"


def test_a_stopped_experiment_goes_on_where_it_stopped(spark, tmp_path):
    ledger, ran = str(tmp_path / "ledger"), []

    def repeat(it, seed):
        ran.append(it)
        return [(it, float(seed))]

    def stops(it, seed):
        if it == 2:
            raise InterruptedError("stopped")
        return repeat(it, seed)

    with pytest.raises(InterruptedError):
        stacking._repeats(spark, stops, (7, 8, 9), SCHEMA, ledger, "x")
    unfinished = tmp_path / "ledger" / "x" / "repeat-2-seed-8" / "attempt-0"
    unfinished.mkdir(parents=True)
    (unfinished / "part-0.parquet").write_text("half a file")  # made up: what a stopped write may leave
    rows = stacking._repeats(spark, repeat, (7, 8, 9), SCHEMA, ledger, "x").collect()
    assert sorted(map(tuple, rows)) == [(1, 7.0), (2, 8.0), (3, 9.0)]
    assert sorted(ran) == [1, 2, 3]


def test_designs_compared_from_a_ledger_are_the_same(spark, tmp_path, monkeypatch):
    people = make(spark, 240, seed=2).drop("role")
    monkeypatch.setattr(stacking, "_munged", lambda *_: (people, ["a", "b", "c"]))
    monkeypatch.setattr(stacking, "EXPERTS", ["logistic", "qda"])
    run = lambda: sorted(map(tuple, stacking.compare_stacking_designs(spark, "", (5, 6), 0, str(tmp_path / "ledger")).collect()))
    first = run()
    assert [r[0] for r in first] == ["baseline_logistic", "baseline_qda", "multi_source", "single_source"]
    assert all(r[1] == 2 for r in first)
    monkeypatch.setattr(stacking.K, "fit_expert", None)  # nothing may be fitted again
    monkeypatch.setattr(stacking.K, "fit_algorithm_experts", None)
    assert run() == first
