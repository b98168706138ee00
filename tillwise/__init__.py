"""tillwise: customer, order, contact and checkout analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared table schemas, typed readers, versioned table writes, ingest with quarantine.
* ``functions`` - Column expressions: strict number parsing, id canonicalisation, delivery fees, bill text.
* ``operators`` - reusable relational building blocks: bounded broadcast, per-group first/top-n, skew-safe
                  ranking, ordered stock allocation, keyed change logs and merges.
* ``plans``     - the analytics themselves, one module per business area.
* ``streaming`` - Structured Streaming versions of the ingest, spend, sales, checkout and contact jobs.
* ``session``   - session settings sized from the input and the cluster (adaptive execution, skew joins).
* ``cli``       - run any query from the command line into a versioned table.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
