"""Business reporting, batch rules and data-quality jobs on Spark DataFrames.

Every job is a plain function from DataFrames (and explicit parameters such as
an ``as_of`` date) to DataFrames. Money stays in exact decimals, rounding is
half away from zero, and the clock is always an argument, never read.

Subpackages:

* ``sources``   - declared table schemas, readers, versioned sinks, text export
* ``functions`` - column transforms (names, padding, number and date formats)
* ``operators`` - relational building blocks (lookups, brackets, dedup, upsert,
                  quality audits, surrogate keys)
* ``plans``     - the reports and batch jobs, one module per business domain
* ``streaming`` - the incremental points job over the card feed
"""

__version__ = "0.1.0"
