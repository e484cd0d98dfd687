"""tesoro: text mining and classification of payment orders on Spark.

The package cleans free-text descriptions, builds per-class word lexicons and
class scores, derives TF-IDF and embedding features, trains Spark ML
classifiers and evaluates stored model outputs, all as DataFrame jobs.

Layout:

- ``functions``: Column-to-Column expressions (text cleaning, hashing, arrays).
- ``sources``: table readers, export-file ingestion and table writers.
- ``operators``: DataFrame operators (lexicon, encoders, vectorisers, splits,
  metrics, models, trial tables, profiling).
- ``plans``: end-to-end jobs over the order tables, one function per job,
  each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over order exports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
