"""Reuse of built column expressions within one Spark application.

Building a large expression (the payload checks, the band rating) costs
thousands of calls from Python into the JVM.  The expressions are unresolved
and independent of any DataFrame, so they are built once per SparkContext and
argument set, and reused by every plan that needs them.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    """Cache ``fn``'s result per active SparkContext and (hashable) arguments."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc), args)
        hit = cache.get(key)
        if hit is None or hit[0] is not sc:
            hit = (sc, fn(*args))
            cache[key] = hit
        return hit[1]

    return wrapper
