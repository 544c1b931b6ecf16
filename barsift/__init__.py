"""barsift: screen and rank financial assets from raw daily price bars with PySpark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` building blocks:

* ``barsift.sources``    read and clean raw price lines, company records and saved reports
* ``barsift.functions``  column expressions: signed log, London day start, report formatting
* ``barsift.operators``  per-ticker series indicators, features, screens, rankings, data checks
* ``barsift.plans``      whole jobs over a folder of tables (ranking job, back-tests, reports)
* ``barsift.streaming``  incremental bar store, upserts and Structured Streaming jobs
"""

__version__ = "0.1.0"
