"""Registry of all jobs, which the CLI exposes as subcommands."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortkit.plans import (
    biopsies,
    biopsy_models,
    experiments,
    exploration,
    features,
    histories,
    loading,
    newcomers,
    preparation,
    progression,
    quality,
    scoring,
    synthesis,
    trajectories,
    tuning,
)
from cohortkit.streaming import cohort, labs

_MODULES = (
    synthesis,
    quality,
    loading,
    histories,
    features,
    exploration,
    trajectories,
    preparation,
    progression,
    scoring,
    newcomers,
    biopsies,
    biopsy_models,
    tuning,
    experiments,
    labs,
    cohort,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
