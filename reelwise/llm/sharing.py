"""Broadcast fitted models to executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


class _PickleByValueWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
