"""Batch jobs that move data between places: extract, transform, load, export and refresh.

Each job takes a session, the folder of its input tables and the location of its output. Without
an output location it works in the session's scratch space, which is handy for a dry run.
"""
