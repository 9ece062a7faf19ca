"""Continuous versions of the jobs, on Structured Streaming.

Each function takes a streaming DataFrame of a raw table, a result location
and a checkpoint location (both in a folder shared by the cluster), starts
the query and returns the ``StreamingQuery``. Result tables equal the batch
jobs' results over everything read so far; restarting from the checkpoint
continues where the stopped query left off.
"""
