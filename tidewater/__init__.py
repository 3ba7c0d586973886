"""tidewater: stream analytics and change-data-capture replication on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators that compose with
``df.transform``. The same operators serve batch tables and Structured
Streaming where the semantics allow it; order-sensitive operators take explicit
order columns because DataFrames carry no arrival order.

Subpackages:

* ``sources``   - table schemas, text readers and stream readers.
* ``functions`` - column expressions (tokenizing, strict integer parsing,
  time formatting, SQL literal quoting).
* ``operators`` - text counting, sensor readings, windows, alerts, sketches
  and the change-data-capture operators.
* ``streaming`` - checkpointed Structured Streaming jobs.
* ``plans``     - end-to-end queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"
