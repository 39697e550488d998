"""Spark jobs for making and enforcing data governance decisions.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` contains readers and writers. ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.2.0"
