"""tillroll: Spark jobs over shopping receipts and the items read from them.

The package turns receipt and receipt-item tables (typed Parquet, or raw CSV
upload lines) into spending reports, data-quality reports, market-basket
statistics and streaming aggregates.  Every job is a plain DataFrame plan:
Catalyst pushes filters into the scans, prunes columns and plans the
shuffles, so the same code runs on a laptop and on a cluster.

Subpackages: ``functions`` (column expressions), ``sources`` (readers),
``operators`` (DataFrame-to-DataFrame analyses), ``sinks`` (report
outputs), ``plans`` (jobs over a folder of tables) and ``streaming``
(Structured Streaming jobs over arriving upload files).
"""

__version__ = "0.1.0"
