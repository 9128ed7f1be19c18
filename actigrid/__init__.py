"""actigrid: Spark jobs that turn coded behaviour logs and wearable-sensor exports
into aligned, labelled and audited per-second timelines.

The package is organised by role:

* ``functions``  - column expressions (label, clock and offset parsing, codes)
* ``sources``    - readers and writers for the study tables and device exports
* ``operators``  - DataFrame -> DataFrame building blocks (expansion, fills,
                   codebook lookups, joins, bouts, profiles, reconciliation)
* ``plans``      - the named jobs, each a function ``(spark, root) -> DataFrame``
* ``streaming``  - Structured Streaming editions of the ingest jobs
"""

__version__ = "0.1.0"
