"""logweave: application-log ETL and rollups on Spark.

Game servers write log lines; a shipper forwards them to two topics and rolls
them into hourly files. logweave turns those lines into typed documents and
tables with DataFrame and Structured Streaming jobs:

* ``operators`` hold the transforms (routing, JSON documents, comma-separated
  tables, rollups, offset bookkeeping, data-quality reports).
* ``sources`` and ``sinks`` read and write records, log files and outputs.
* ``functions`` hold the column expressions the operators share.
* ``streaming`` holds the long-running jobs built from the operators.
* ``plans`` binds the operators to named tables in a folder, one function per
  report or job.
"""

from logweave.config import prepare_session, shared_dir
from logweave.specs import DEFAULT_ROUTES, Route

__all__ = ["DEFAULT_ROUTES", "Route", "prepare_session", "shared_dir"]
