"""Structured Streaming jobs that incrementally update stored tables as source rows arrive.

Court records can arrive months late and must still be processed, so no event-time watermark could
safely evict state. State therefore lives in the store's tables rather than in Spark's state store:
each micro-batch is aggregated and merged into them, and they stay queryable while streams run.
"""
