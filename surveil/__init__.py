"""Public-health data ingestion and incidence analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
readers and writers. Batch jobs are in ``plans`` and streaming jobs in ``streaming``;
``catalog`` lists them all.
"""

__version__ = "0.1.0"
