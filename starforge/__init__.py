"""starforge: music-listening and border-arrival ETL on Spark.

The package turns raw activity logs, a song catalogue, arrival records, city
temperatures and code-list text into analysis tables: typed staging tables,
star schemas under four load policies, keyed lookup tables, cleaned and
enriched arrival facts, data-quality reports and streaming refreshes.

Modules are grouped by role:

* ``sources``   - readers and writers for the raw inputs and for outputs.
* ``functions`` - column expressions (time conversion, calendar parts, keys,
  type conformance, text matching).
* ``operators`` - reusable DataFrame operators (de-duplication, song matching,
  load policies, quality checks).
* ``plans``     - the jobs built from them: star loads, dimensions, lookups,
  arrivals, listening analytics.
* ``streaming`` - Structured Streaming versions of the recurring loads.
"""

__version__ = "0.1.0"
