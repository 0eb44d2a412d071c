"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dugout.plans.draft import jobs as draft
from dugout.plans.ingest import jobs as ingest
from dugout.plans.league import jobs as league
from dugout.plans.models import jobs as models
from dugout.plans.players import jobs as players
from dugout.plans.publish import jobs as publish
from dugout.plans.squads import jobs as squads
from dugout.plans.stages import jobs as stages
from dugout.plans.transfers import jobs as transfers
from dugout.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    publish,
    ingest,
    league,
    squads,
    players,
    draft,
    transfers,
    models,
    streaming,
    stages,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def subject(job: Job) -> str:
    """Return the name of the package that a job belongs to."""
    return job.__module__.split(".")[-2]


def writes_files(job: Job) -> bool:
    """Return whether a job accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(job).parameters
