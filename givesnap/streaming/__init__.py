"""Structured Streaming jobs over ledger postings and contact reports that
arrive as files in a landing folder.

Each job keeps its state in a checkpoint folder, so a stopped query resumes
from its last committed micro-batch, and writes what a micro-batch produced
to a log partition named by the batch id. A replayed batch overwrites its own
partition, so the log holds every batch exactly once. Readers fold the log
into the reported table with one grouped aggregation.
"""
