"""Registry of the queries exported by each package, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clubmart import (
    ingest,
    journeys,
    measures,
    models,
    plans,
    quality,
    reports,
    retention,
    sketches,
    streaming,
)

_PACKAGES = (
    plans,
    measures,
    ingest,
    quality,
    reports,
    journeys,
    retention,
    sketches,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
