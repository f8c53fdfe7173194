"""Dependency-driven job submission."""

from __future__ import annotations

import threading
import time

import pytest

from salesmart.plans.concurrency import run_graph


def test_tasks_start_after_their_dependencies_only():
    events: list[tuple[str, str]] = []
    lock = threading.Lock()

    def task(name, seconds):
        def run():
            with lock:
                events.append(("start", name))
            time.sleep(seconds)
            with lock:
                events.append(("end", name))
            return name
        return run

    result = run_graph({"a": task("a", 0.2), "b": task("b", 0.05), "c": task("c", 0.01), "d": task("d", 0.01)},
                       {"c": ["a"], "d": ["b"]})
    assert result == {"a": "a", "b": "b", "c": "c", "d": "d"}
    pos = {e: i for i, e in enumerate(events)}
    assert pos[("end", "a")] < pos[("start", "c")]
    assert pos[("end", "b")] < pos[("start", "d")]
    assert pos[("start", "d")] < pos[("end", "a")]


def test_failure_stops_dependents():
    ran = []

    def boom():
        raise RuntimeError("step failed")

    with pytest.raises(RuntimeError):
        run_graph({"a": boom, "b": lambda: ran.append("b")}, {"b": ["a"]})
    assert ran == []


def test_cycle_is_rejected():
    with pytest.raises(ValueError):
        run_graph({"a": lambda: 1, "b": lambda: 2}, {"a": ["b"], "b": ["a"]})
