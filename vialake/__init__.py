"""vialake: vehicle-telemetry lake jobs on Spark.

Position events flow from a keyed JSON topic into a vehicle-partitioned
Parquet landing layer, are tagged with their nearest locality and move on
to a staging layer.  A batch job builds the locality dimension from a raw
gazetteer dump, and stored route geometries replay as position events.

Every operator is a function from DataFrames (or Columns) to a DataFrame
(or Column) built from Spark's own functions, so batch and Structured
Streaming jobs share one code path.
"""

__version__ = "0.1.0"
