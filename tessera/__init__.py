"""tessera: Spark-native analytics for film ratings, radio transcript streams and tabular exports.

The package is a set of plain DataFrame and Column functions:

* ``tessera.sources``   typed table readers, delimited text readers and writers, stream sources and sinks
* ``tessera.functions`` Column expressions (dates, text statistics, validators, array and map helpers)
* ``tessera.operators`` table operators (top-k, lookups, global numbering, splits, cells, keyed loads,
  anchored segments, sliding-window audits, station documents)
* ``tessera.plans``     end-to-end jobs, one function per question, each taking ``(spark, data_dir)``
* ``tessera.streaming`` Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
