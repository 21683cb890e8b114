"""Ad-server report analytics on Spark: from raw downloads to the footprint snapshot."""

__version__ = "0.1.0"
