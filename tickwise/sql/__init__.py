"""Reference SQL (DuckDB dialect) stating what each query returns.

One ``<query>.sql`` file per query, over the tables registered as views
under their own names.  ``{name}`` placeholders take the query's default
parameters, and those of ``PARTS`` the SQL of another job.  Tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources

from tickwise import jobs

PARAMETERS = {
    "now_ms": jobs.DEFAULT_NOW_MS,
    "minutes": jobs.DEFAULT_MINUTES,
    "from_ms": jobs.DEFAULT_FROM_MS,
    "to_ms": jobs.DEFAULT_TO_MS,
}

PARTS = {"accepted_quotes": "quote_ingest", "accepted_leverage": "leverage_ingest", "faulty_prices": "symbol_price_anomalies"}


def reference_sql(**overrides) -> dict[str, str]:
    """Every query's reference SQL with its parameters filled in."""
    texts = {entry.name[:-4]: entry.read_text() for entry in resources.files(__package__).iterdir() if entry.name.endswith(".sql")}
    params = {**PARAMETERS, **overrides}
    # Some queries build on the SQL of others.
    parts = {name: texts[job].format(**params) for name, job in PARTS.items()}
    parts["accepted_gateway"] = parts["accepted_quotes"].replace("quote_requests", "gateway_requests")
    params |= parts
    return {name: texts[name].format(**params) for name in sorted(texts)}
