"""granary: a PySpark lakehouse for a grocery chain's daily data.

The package lands raw source tables and API feeds (bronze), cleans them by
declarative table specs (silver), builds a star-schema mart (gold), answers
ranking and aggregation reports, checks data quality and table layout, and
runs streaming enrichment, rule-based alerts and windowed counts.

Subpackages:

* ``sources``    - file, table, JDBC and HTTP-feed readers and writers
* ``functions``  - column-level helpers (date parsing, JSON bodies, scalar UDFs)
* ``operators``  - reusable DataFrame -> DataFrame operators
* ``plans``      - the batch jobs: retail, stock-out and exchange-rate loads,
                   marts, reports, layout experiments and exports
* ``films``      - film-rental reports over a normalized rental schema
* ``quality``    - profiles, key checks, audits, diffs, repairs and contracts
* ``streaming``  - Structured Streaming jobs
"""

__version__ = "0.1.0"
