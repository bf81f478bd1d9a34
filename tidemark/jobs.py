"""Catalogue of the runnable jobs, for the command line."""

from __future__ import annotations

from tidemark.plans import closes, customers, daily, erasure, exposure, extracts, known_history, layout, medallion, messages, order_history, orders, profile_types, reporting, star, tier_feed, trends
from tidemark.streaming import cdc, feed_audit, profiles

MODULES = [reporting, trends, closes, medallion, daily, customers, erasure, orders, tier_feed, exposure, extracts, messages, profile_types, star, order_history, known_history, layout,
           cdc, feed_audit, profiles]


def catalogue() -> dict:
    """Every public job function ``(spark, raw_dir) -> DataFrame`` by name."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:code.co_argcount - len(fn.__defaults__ or ())] == ("spark", "raw_dir"):
                jobs[name] = fn
    return jobs
