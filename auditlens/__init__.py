"""auditlens: security audit-log analytics as Spark DataFrame jobs.

The library reads authentication, web-application and database audit events
in one schema and offers composable ``DataFrame -> DataFrame`` operators for
profiling, detection of suspicious activity, dashboard datasets, log search,
ingest of raw batches and a Structured Streaming layer for live alerts.

Modules:

* :mod:`auditlens.sources` - table readers with declared schemas and sinks.
* :mod:`auditlens.functions` - ``Column`` helpers: predicates, IP addresses,
  JSON details, exact rounding, time parsing.
* :mod:`auditlens.operators` - the analyses, each a function of DataFrames.
* :mod:`auditlens.plans` - dashboard datasets and named jobs over a data folder.
* :mod:`auditlens.streaming` - continuous ingest and live alerts.
"""

__version__ = "0.1.0"
