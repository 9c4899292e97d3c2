"""Collect metrics during a write to avoid a second scan of the data."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_totals(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], Counter]]:
    """Return the observed `df` and a function that returns each metric's sum after the write.

    There must be no shuffle between the observation and the write. Spark counts retried tasks
    exactly once only in a job's final stage, not in earlier stages.
    """
    observation = Observation()
    sums = [F.sum(metric.cast("long")).alias(name) for name, metric in metrics.items()]

    def get_totals() -> Counter:
        # A plan that turns out to be empty is pruned together with its metrics.
        observed = observation.get if observation._jo.getRow().size() else {}
        return Counter({name: total or 0 for name, total in observed.items()})

    return df.observe(observation, *sums), get_totals
