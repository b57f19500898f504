"""Memoization of large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds columns from hashable arguments, per Spark context.

    Building a large expression takes hundreds of JVM calls, which a stream would repeat for every micro-batch.
    """

    @lru_cache(maxsize=16)
    def cached_build(_spark_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
