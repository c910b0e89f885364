"""Reconcile-and-report extracts of livestock inspections on Spark.

The package compares the registered record of each animal with what an
inspector observed, translates and overrides finding codes, computes
compliance rates per holding and writes numbered, pipe-delimited extracts.
A queue and a delivery ledger make the weekly run incremental, retryable and
reversible, in batch or as a Structured Streaming job.

Layout:

* ``sources``   typed scans of the input tables, state snapshots
* ``functions`` column expressions shared by the operators (code lists,
  text cleaning, exact integer arithmetic)
* ``operators`` DataFrame-to-DataFrame operators: findings, animals,
  inspections, holdings, queue and ledger transforms, audits, numbering
* ``plans``     the three reports, the export sink and the extract run
* ``streaming`` the queue drained as a stream
* ``jobs``      one entry point per query, taking ``(spark, base_path)``
"""

from herdrecon.context import RunContext

__all__ = ["RunContext"]
