"""tessera: word frequencies, sparse matrix products and link analysis as Spark DataFrame jobs.

The package is a set of functions from DataFrames to DataFrames.  Sources turn
tables and text files into typed DataFrames, ``functions`` holds column
expressions, ``operators`` holds the relational building blocks, ``plans``
holds the end-to-end jobs over a folder of tables, and ``streaming`` holds the
Structured Streaming versions of the jobs that consume arriving data.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
