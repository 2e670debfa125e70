"""Match-integrity analytics on Spark: from raw football results to 0-100 integrity scores."""

__version__ = "0.1.0"
