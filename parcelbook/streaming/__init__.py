"""Structured Streaming runners: the batch steps run per micro-batch."""
