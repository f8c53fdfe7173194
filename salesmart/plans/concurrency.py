"""Submitting independent Spark jobs at the same time.

Tables of one dependency level (two silver lookups, the five marts, the five
sources of a landing) do not read each other, so their jobs are submitted
from a small thread pool.  Spark's scheduler runs them side by side and keeps
the cluster busy while one job waits on a small final stage.  The first
failure is re-raised after the level finishes, so a later level never starts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_level(tasks: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run the tasks concurrently; results in task order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
    return [f.result() for f in futures]


def run_graph(tasks: dict[str, Callable[[], T]], deps: dict[str, Sequence[str]]) -> dict[str, T]:
    """Run tasks concurrently, each as soon as the tasks it depends on are done.

    A failed task fails every task that depends on it, and the first failure
    is re-raised once all started tasks have finished.
    """
    order = _topological(tasks, deps)
    with ThreadPoolExecutor(max_workers=max(1, len(order))) as pool:
        futures = {}
        for name in order:
            needs = [futures[d] for d in deps.get(name, ()) if d in futures]

            def run(name=name, needs=needs):
                for f in needs:
                    f.result()
                return tasks[name]()

            futures[name] = pool.submit(run)
    return {name: futures[name].result() for name in order}


def _topological(tasks, deps) -> list[str]:
    done: list[str] = []
    seen: set[str] = set()

    def visit(name: str, path: tuple[str, ...]) -> None:
        if name in seen:
            return
        if name in path:
            raise ValueError(f"dependency cycle through {name!r}")
        for d in deps.get(name, ()):
            if d in tasks:
                visit(d, path + (name,))
        seen.add(name)
        done.append(name)

    for name in tasks:
        visit(name, ())
    return done
