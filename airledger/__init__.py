"""Aircraft state vectors on Spark: from raw polls to a stored history, live marts and analyses."""

__version__ = "0.1.0"
