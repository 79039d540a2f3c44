"""mailwatch: compromised mail-account detection and source-address threat reporting on Spark.

The package turns mail-delivery logs (saved HTML report screens or a stream of delivery records) into
per-sender profiles, flags senders that look compromised, keeps an incremental ledger of the source
addresses already seen, scores new addresses against landed reputation-service responses, and builds
the flat reports and chart datasets that analysts read.

Layout:

* ``functions``  - column expressions shared by all jobs (regex extraction, HTML text, exact rounding).
* ``sources``    - readers for the landed tables and file formats.
* ``operators``  - pure ``DataFrame -> DataFrame`` transformations, one module per domain.
* ``plans``      - whole jobs: read tables, compose operators, write sinks.
* ``streaming``  - Structured Streaming versions of ingestion, detection and ledger upkeep.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
