"""Structured Streaming jobs over landed feed files.

Every job reads a file stream with an explicit schema, keeps its progress in
a checkpoint folder, and writes through sinks that are keyed by micro-batch
id: a replayed micro-batch overwrites its own output instead of adding to it,
so a stop, restart or replay gives the same final tables as one run.
"""
