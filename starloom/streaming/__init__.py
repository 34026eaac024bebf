"""Structured Streaming versions of the loads.

Each stream uses ``foreachBatch``: the micro-batch is first stored under its
batch id (rewriting the same id on a retry, so a restart never counts rows
twice), then the affected outputs are rebuilt from everything received. Keys
come from key registries that only ever add entries, so a surrogate key never
changes once given, whatever order the rows arrive in.
"""
