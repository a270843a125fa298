"""DuckDB expected-result SQL, one file per query, stating what each exactly defined query returns.

The SQL runs over views named as the tables.  Queries whose results are
approximate (sketches, quantiles) have no file.  Two files leave
``loaded_at`` null because it is the run time; they are checked with that
column set aside and are not part of ``oracle_queries``.
"""

from __future__ import annotations

from importlib import resources

# Queries whose expected SQL leaves the run-time column null.
RUN_TIME_COLUMNS = {"latest_offer_prices": "loaded_at", "monitored_offer_prices": "loaded_at"}


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def oracle_queries() -> dict[str, str]:
    """Expected SQL of every query that has one and returns exactly defined rows."""
    return {n: expected_sql(n) for n in expected_names() if n not in RUN_TIME_COLUMNS}
