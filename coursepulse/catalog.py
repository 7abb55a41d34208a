"""Registry of the streaming and batch jobs available from the CLI, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from coursepulse import models, plans, streaming
from coursepulse.streaming import (
    course_signals,
    delivery,
    feeds,
    history,
    learner_state,
)
from coursepulse.streaming.deployment import JobFactory, core_jobs

OPTIONAL_STREAMS = (
    course_signals.ActiveUserChanges,
    course_signals.ApproxActiveUsers,
    course_signals.EventTimeCounts,
    course_signals.SpikeAlerts,
    delivery.VideoDeliveryMatch,
    feeds.DistinctEventFeed,
    feeds.TopicRouter,
    history.ClosedWindowHistory,
    learner_state.LearnerStateMerge,
    learner_state.UserVisits,
    learner_state.ViewerPlayTotals,
)


def get_streaming_jobs(wall_clock: bool = False) -> dict[str, JobFactory]:
    """Return streaming job factories by name: the seven core jobs, then the optional ones."""
    return core_jobs(wall_clock) | {job.name: job for job in OPTIONAL_STREAMS}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover batch jobs: public functions of the form ``(spark, data_dir, ...) -> DataFrame``."""
    jobs = {}
    for package in (plans, models, streaming):
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            for name, member in inspect.getmembers(
                import_module(module.name), _is_folder_job
            ):
                if member.__module__ == module.name:
                    jobs[name] = member
    return jobs


def _is_folder_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
