"""Run a job's tasks concurrently and resume interrupted jobs."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from graphlib import TopologicalSorter
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from orderlake import files

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class Task(NamedTuple):
    """An idempotent step that persists its output and depends on the tasks named in ``after``."""

    run: Callable[[], object]
    after: Sequence[str] = ()


class Stopped(Exception):
    """Raised when a job is asked to stop before it completes. Rerun the job to resume it."""


def never() -> bool:
    """Return False; the default ``should_stop`` callback, which lets a job run to completion."""
    return False


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_tasks(
    spark: SparkSession,
    tasks: Mapping[str, Task],
    checkpoint_dir: str,
    should_stop: Callable[[], bool] = never,
) -> None:
    """Run tasks in dependency order, skipping any with a completion marker in ``checkpoint_dir``.

    A failed task blocks only its downstream tasks. Its error is raised once the rest have run.
    """

    def try_run_task(name: str) -> Exception | None:
        marker_path = f"{checkpoint_dir}/{name}.json"
        try:
            if not files.exists(spark, marker_path):
                if should_stop():
                    raise Stopped(f"Stopped before {name}")
                tasks[name].run()
                files.write_metadata(spark, marker_path, {"done": True})
        except Exception as error:
            log.info("Task %s did not finish: %s", name, error)
            return error
        return None

    sorter = TopologicalSorter({name: task.after for name, task in tasks.items()})
    sorter.prepare()
    errors = []
    while ready := sorter.get_ready():
        outcomes = run_concurrently(
            spark, [functools.partial(try_run_task, name) for name in ready]
        )
        sorter.done(
            *(
                name
                for name, error in zip(ready, outcomes, strict=True)
                if error is None
            )
        )
        errors += [error for error in outcomes if error is not None]
    if errors:
        raise min(errors, key=lambda error: isinstance(error, Stopped))
