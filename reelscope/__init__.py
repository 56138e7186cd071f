"""reelscope: rating and review analytics as Spark DataFrame jobs.

The library is organised by layer:

* ``sources``   -- readers and writers for the tables and the delimited text files.
* ``functions`` -- column expressions (text cleaning, field splitting, number formats, age bands).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (dedupe, aggregates, ranking).
* ``plans``     -- the analyses themselves, each a function of input DataFrames.
* ``streaming`` -- Structured Streaming versions of the running counts.
* ``folder``    -- every analysis bound to a folder of Parquet tables: ``fn(spark, folder)``.
* ``jobs``      -- command-line jobs that read text files and write reports.
"""

__version__ = "0.1.0"
