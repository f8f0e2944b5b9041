"""farelens: trip and geospatial analytics on Spark DataFrames.

Sub-packages:

* ``sources``   -- readers and writers: parquet tables, CSV text, GeoJSON documents.
* ``functions`` -- Column -> Column building blocks (parsing, trip arithmetic, geometry).
* ``operators`` -- DataFrame -> DataFrame steps (cleaning, zone lookup, spatial joins, reports).
* ``plans``     -- end-to-end jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the ingest and running reports.
"""

__version__ = "0.1.0"
