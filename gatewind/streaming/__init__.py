"""Structured Streaming versions of the loads, using checkpoints instead of load markers.

No job sets a watermark, because corrections and observations must be applied however late they
arrive. Where state would grow with the row count, the target table serves as the state, and each
micro-batch reads only the monthly partitions it affects. Streams and batch refreshes may load the
same warehouse, but not concurrently.
"""
