"""Query name -> library job of (spark, data_dir), for the tests."""

from __future__ import annotations

from fleetlens.__main__ import available_jobs


def jobs() -> dict:
    return available_jobs()
