"""shelfline: offline recommendation data work as Spark DataFrame jobs.

The package turns raw reader, book, rating and item exports into typed tables
and training samples, encodes features, builds item sequences and transition
graphs, learns item and reader vectors, searches neighbours, and trains and
evaluates a ranking model.

Layout:

* ``sources``   -- explicit schemas, readers and writers (Parquet, CSV, text,
  versioned model folders).
* ``functions`` -- column expressions shared by the operators (cleaning,
  hashing, vector arithmetic).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs of ``(spark, data_dir)`` that read the raw
  tables, run the operators and write their outputs.
* ``streaming`` -- Structured Streaming and incremental versions of the
  ingest, statistics and graph jobs.
"""

__version__ = "0.1.0"
