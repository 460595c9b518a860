"""Patent statistics on Apache Spark.

The library filters international (PCT) patent publications by technology sector, joins them to an
inventor registry and computes fractional patent counts by inventor country.

``functions`` contains column expressions; ``operators``, ``graphs`` and ``models`` contain DataFrame
transformations; and ``sources`` contains readers and writers. Batch jobs are in ``plans``, streaming jobs
in ``streaming``, and predefined queries over a directory of Parquet tables in ``queries``.
"""

__version__ = "0.1.0"
