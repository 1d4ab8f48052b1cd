"""strata: batch and streaming data jobs on Apache Spark.

The package turns raw text, log, fixed-width, JSON-message and relational
inputs into tidy DataFrames and runs the analytics over them as Spark plans:

* ``strata.sources``   readers and decoders for raw inputs (text, CSV,
  fixed-width weather lines, access logs, message topics, JDBC, Avro)
* ``strata.functions`` Column -> Column building blocks (tokenizers, money
  parsing, JSON encode/decode, stable row ids)
* ``strata.operators`` DataFrame -> DataFrame building blocks (filters,
  grouped top-k, arg-max, keyed cell tables, sinks, sketches)
* ``strata.plans``     the batch jobs, one module per domain
* ``strata.streaming`` the Structured Streaming jobs
"""

__all__ = ["session"]
