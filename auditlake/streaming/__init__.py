"""Structured Streaming jobs that incrementally update warehouse tables.

Headers and responses can arrive weeks late and must still be counted, so these jobs cannot bound their
state with a watermark, which drops late rows. They store state in partitioned warehouse tables instead
of on the executors, and each micro-batch reads and rewrites only the affected partitions.
"""
