"""Finding a job of the library by its query name."""

from __future__ import annotations

from plumeline.plans import archive, calibration, current, exports, health, hourly, ingest, landing, research, streams, wind

MODULES = (archive, calibration, current, exports, health, hourly, ingest, landing, research, streams, wind)


def job(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f) and getattr(f, "__module__", "") == m.__name__:
            return f
    raise KeyError(name)
