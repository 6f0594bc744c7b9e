"""Structured Streaming jobs over a landing folder of request records.

Each job reads the records with the declared schema, keeps its progress in
a checkpoint folder, and writes through ``foreachBatch`` with merges that
are idempotent per micro-batch, so a restart from the checkpoint neither
loses nor double counts records.
"""
