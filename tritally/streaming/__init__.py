"""Structured Streaming jobs that can be stopped and resumed with exactly-once semantics.

Fixed-size state, such as a sketch, is kept in Spark's state store. Unbounded state that never
expires, such as an exact histogram, is kept in Parquet tables instead, where it uses no executor
memory and other jobs can read it.
"""
