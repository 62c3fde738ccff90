"""catqual: data-quality scoring of open-data catalogs on Spark.

The package lists a portal's assets, selects the eligible datasets, reads their
landed API pages, profiles every dataset in one distributed plan and reports
eleven 0-10 quality scores per dataset. It also maintains a dated report history
and an audit table.

Layout:

* ``sources``   -- fixed-schema readers of the input tables and the page fetcher.
* ``functions`` -- Column helpers (number and date parsing, cadence limits, JSON text).
* ``operators`` -- DataFrame -> DataFrame building blocks (catalog, pages, profile,
  scores, history, audit, sketches).
* ``plans``     -- end-to-end queries and jobs over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the report and a fetch monitor.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
