"""tallgrass: a Spark-native batch pipeline for a creature catalog served by a REST API.

The package crawls listing and detail documents, flattens their JSON into five raw
datasets, appends them to warehouse tables, publishes deduplicated staging views and
answers the catalog's analytical questions, all as Spark DataFrame and SQL jobs.

Layout:

- ``sources``: reading folders of tables, the lake (Parquet datasets), the warehouse
  (catalog tables with checked appends) and the distributed HTTP fetch.
- ``functions``: column expressions (ids from URLs, table names from paths, JSON checks).
- ``operators``: reusable DataFrame operators (ties and top-k, sketches, k-means,
  set similarity).
- ``plans``: the catalog's jobs and queries, built from the pieces above.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``queries``: every named query as a function of ``(spark, folder)``.
"""

__version__ = "0.1.0"
