"""Registry of all predefined query plans, keyed by name."""

import inspect

from tillwright.plans import (
    analysis,
    archive,
    audits,
    queue,
    reports,
    staging,
    streams,
    summaries,
)

PLANS = {
    name: plan
    for module in (
        staging,
        summaries,
        reports,
        queue,
        archive,
        audits,
        analysis,
        streams,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
