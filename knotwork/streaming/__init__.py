"""Structured Streaming jobs that incrementally update stored graphs and tables.

No job drops late data with a watermark, so after any micro-batch the stored result matches the
batch analysis of all rows received so far. Each ``start`` function returns the running query. When
restarted on the same store, a query resumes from its checkpoint.
"""
