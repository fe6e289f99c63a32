"""episcope: disease-surveillance analytics as Spark DataFrame jobs.

The package turns landed surveillance data (LGA weekly counts, patient line
lists, weather payloads, national bulletins, case registrations, alert logs
and case event streams) into weekly and monthly series, burden and quality
reports, anomaly alerts, forecasts, triage, risk rankings and notifications.

Layout:

* ``sources``   – explicit schemas, table readers and publishing sinks.
* ``functions`` – reusable Column expressions (ISO weeks, rounding, flags).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks.
* ``plans``     – end-to-end jobs that read tables and compose operators.
* ``streaming`` – Structured Streaming jobs over the case event stream.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
