"""Read what an observation has counted."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def observed(observation: Observation, **without_rows) -> dict:
    """The figures of an observation whose action has run.

    Spark drops an observation from a plan that it proves empty, and its result
    then cannot be read: ``without_rows`` holds the figures of that case.
    """
    try:
        return observation.get
    except Py4JJavaError as error:
        if "AssertionError" not in str(error.java_exception):
            raise
        return without_rows
