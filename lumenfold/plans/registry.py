"""Job registry and a runner for multi-stage jobs."""

import importlib
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from lumenfold import plans
from lumenfold.sources.store import Store

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job[Job: Callable[..., DataFrame]](function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def run_stages(
    store: Store,
    pipeline_name: str,
    stages: Mapping[str, Callable[[], object]],
    selected: Sequence[str] | None,
) -> None:
    """Run the `selected` stages, or all if None. An interrupted full run resumes after its last completed stage."""
    if selected is not None:
        if unknown := set(selected) - set(stages):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {list(stages)}"
            )
        for stage in filter(set(selected).__contains__, stages):
            stages[stage]()
        return

    runs_dir = store.root / "_runs" / pipeline_name
    run_id = max(map(int, runs_dir.names()), default=0)
    if set(stages) <= set((runs_dir / str(run_id)).names()):
        run_id += 1
    for stage, run_stage in stages.items():
        success_marker = runs_dir / str(run_id) / stage
        if not success_marker.exists():
            run_stage()
            success_marker.create()
