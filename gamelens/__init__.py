"""gamelens: game catalog and player review analytics on Apache Spark.

The package is a set of functions over Spark DataFrames and Columns:

* ``gamelens.sources``   reading and writing the CSV and Parquet tables
* ``gamelens.functions`` column expressions (dates, text cleaning, labels, links)
* ``gamelens.operators`` DataFrame operators (search, charts, popularity,
  features, the sentiment model and its metrics)
* ``gamelens.plans``     batch jobs composed from the operators, each taking
  a session and the folder that holds the tables
* ``gamelens.streaming`` Structured Streaming versions of the review jobs
"""

__version__ = "0.1.0"
