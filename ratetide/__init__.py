"""Ingestion, validation and momentum analysis of daily exchange rates on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and stored tables, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.2.0"
