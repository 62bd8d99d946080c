"""railspark: rail-car sensor telemetry on Apache Spark.

Raw logger exports become car, environment and stream records; every reading
is placed on the nearest surveyed track point of its geohash cell, in batch
or as a stream; tables are joined on position and on keys, including tables
stored one column at a time; and the results are profiled, validated and
sized.  Subpackages: ``functions`` (column expressions), ``sources`` and
``sinks`` (files and collections), ``operators`` (DataFrame to DataFrame
steps), ``plans`` (ready-to-run jobs over a folder of tables) and
``streaming``.
"""

__version__ = "0.1.0"
