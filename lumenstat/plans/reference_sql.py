"""All reference SQL of the studies, keyed by query name."""

from __future__ import annotations


def reference_queries() -> dict[str, str]:
    from lumenstat.plans import ratings_sql

    out: dict[str, str] = {}
    out.update(ratings_sql.QUERIES)
    for name in ("games_sql", "coffee_sql"):
        try:
            mod = __import__(f"lumenstat.plans.{name}", fromlist=["QUERIES"])
        except ImportError:
            continue
        out.update(mod.QUERIES)
    return out
