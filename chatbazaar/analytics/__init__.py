"""Messaging and marketplace analytics.

Large inputs are first aggregated into summaries: counts, sums and min/max values per key. Reports
are built from these summaries. Names are joined after aggregation, when both sides have one row
per key, to avoid join skew. The streaming jobs maintain running totals and build their reports
with the same functions.
"""
