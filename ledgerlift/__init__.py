"""ledgerlift: bank core data migration and reconciliation on Spark.

The library moves legacy banking data into a target core and proves it
arrived intact.  Every step is a DataFrame transformation:

* ``sources`` read landed extracts, specs and parquet folders;
* ``functions`` hold column expressions shared by the operators;
* ``operators`` reshape, check, split, nest, batch and compare tables;
* ``sinks`` append, replace, upsert, archive and land tables;
* ``plans`` wire operators into the named jobs a migration team runs;
* ``streaming`` consumes the core's reply topics with Structured Streaming.
"""

__version__ = "0.1.0"
