"""Streaming jobs that incrementally update tables as files arrive.

Each stream owns one output folder containing its checkpoint and one commit per micro-batch. Results are
independent of arrival order, batch boundaries and restarts, and late-arriving rows are never dropped.
"""
