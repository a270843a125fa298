"""Find a query's (spark, root) function in the plan modules by name."""

from __future__ import annotations

from lakeshore.plans import boards, compaction, files, issues, prices, reports, schemas, services, streams

MODULES = [prices, issues, boards, compaction, services, files, schemas, reports, streams]


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
