"""Batch jobs that validate their input and write their results to an output directory.

Every output directory is a :class:`tritally.storage.store.Store`. A rerun replaces its tables
atomically, and an interrupted run leaves the previous tables intact.
"""
