"""Loan-default analytics on Spark: from raw lending files to risk marts and scored applications."""

__version__ = "0.1.0"
