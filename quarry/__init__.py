"""quarry: everyday data-engineering jobs expressed as Spark DataFrame plans.

The package is a library of plain functions over ``pyspark.sql.DataFrame``:

* ``quarry.sources``   -- reading and writing tables, CSV, JSON, XML, text and JDBC;
* ``quarry.functions`` -- column expressions (ages, elapsed time, text cleaning, arrays);
* ``quarry.operators`` -- reusable relational, statistical and ordered-sequence operators;
* ``quarry.plans``     -- complete reports for the dormitory, census, film rental,
  salary, review and device-reading workloads;
* ``quarry.streaming`` -- incremental file ingestion with Structured Streaming.

Every operator returns a lazy DataFrame (or performs a distributed write), so Catalyst
plans the whole job and nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
