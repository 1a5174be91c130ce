"""Toxic-comment labelling, training, scoring and monitoring on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` batch jobs that read and write paths, ``streaming`` their streaming
counterparts, and ``queries`` predefined reports over a directory of the standard tables.
"""

__version__ = "0.1.0"
