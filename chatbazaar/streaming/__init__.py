"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Feeds contain duplicates and rows that arrive weeks late. Results must still be exact, so no
watermarks are used. Results are independent of arrival order, batch boundaries and restarts.

Each micro-batch aggregates only its own rows and writes only the affected table rows. `feeds` reads
the input, `state` persists state across batches, and `runtime` commits each batch exactly once.
"""
