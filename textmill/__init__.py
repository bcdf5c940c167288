"""textmill: text mining over crawled news pages as Spark DataFrame jobs.

Layout:

* ``functions`` – column expressions (term extraction, text composition,
  vector arithmetic) shared by every job.
* ``sources`` – table readers, schema checks, snapshot writers, exports.
* ``operators`` – DataFrame -> DataFrame building blocks (corpus selection,
  TF-IDF, snapshot queries, vector search, TextRank, model fits).
* ``plans`` – runnable jobs taking ``(spark, data_dir)``: they read the named
  tables under ``data_dir`` and call the operators with the job's settings.
* ``streaming`` – Structured Streaming jobs over the page table.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
