"""Batch jobs that apply the service's write requests to stored copies of the operational tables.

The service processes requests sequentially. These jobs produce the same outcomes with joins and
aggregations, using two conventions:

* Every pending request has a `step`, its sequence number in chronological order.
* A table may have `born_at` and `removed_at` columns holding the steps at which each row is
  inserted and deleted. Only rows that exist at a request's step are visible to that request.

The `decide_*` functions add an `outcome` to each request. Other functions convert accepted requests
into table rows. `RequestLedger` publishes those rows together with the outcomes.
"""
