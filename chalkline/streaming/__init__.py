"""Streaming queries that update tables incrementally as export files arrive.

Records can arrive months late, as duplicates or as corrections, so no stream uses a watermark. Each table
always matches the batch model's output for the records received so far, with exclusions disabled.

Delivery milestones are a few min/max aggregates per message, held in Spark's state store, which
:mod:`chalkline.session` configures to be disk-backed. The other streams keep the latest version of each
record in a table partitioned by day. Each micro-batch scans keys and dates to find the affected partitions,
reads full rows from only those partitions, and recomputes only the affected results.
"""
