"""Registry of all batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelwise.plans import (
    collaborative,
    combining,
    content,
    evaluating,
    learning,
    recommending,
    segments,
    serving,
    subscribers,
    trends,
    views,
)
from reelwise.streaming import lists as list_streams
from reelwise.streaming import users as user_streams
from reelwise.streaming import views as view_streams

_MODULES = (
    recommending,
    serving,
    views,
    collaborative,
    content,
    trends,
    segments,
    subscribers,
    evaluating,
    combining,
    learning,
    view_streams,
    user_streams,
    list_streams,
)
_JOB_PARAMETERS = ["spark", "source", "output", "settings"]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getfullargspec(member).args == _JOB_PARAMETERS
}
