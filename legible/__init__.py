"""Readability analytics for a large archive of plain-text books, on Spark.

The package catalogues a tree of book text files and their RDF/XML metadata,
plans mirror copies and uploads, and scores every text with the Flesch-Kincaid
grade level and Flesch reading ease. All table work is expressed with the
DataFrame API so that Catalyst plans it and the cluster runs it.

Subpackages:

* ``functions`` -- Column -> Column helpers (sentence, word, score, path rules).
* ``sources``   -- readers and writers with declared schemas.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs taking ``(spark, root)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
