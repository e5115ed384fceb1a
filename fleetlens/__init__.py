"""fleetlens: Spark jobs that stage managed-IT fleet data and build compliance marts.

The package turns landed vendor exports (devices, sites, variables, alerts,
activity logs, operating-system support feeds and hardware assets) into typed
staging tables, enriches them with OS parsing, patch scores, staleness flags
and alert labels, and joins them into reporting marts.

Layout:

* ``functions``  – reusable Column expressions (epoch conversion, regex helpers).
* ``sources``    – readers for landed documents and writers for snapshots/tables.
* ``operators``  – ``DataFrame -> DataFrame`` transforms, one module per subject.
* ``plans``      – runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  – Structured Streaming variants of the staging jobs.
"""

__version__ = "0.1.0"
