"""Spark analytics for labour-court case histories: which hearings moved their case forward."""

__version__ = "0.1.0"
