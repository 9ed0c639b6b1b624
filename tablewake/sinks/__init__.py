"""Crash-safe writers for landing batches, replicas and other stored tables."""
