"""Structured Streaming queries that keep warehouse tables up to date.

Every ``start_*_stream`` function starts a query and returns it. Without an ``interval`` the query processes the
available data and stops; with one, such as ``"1 minute"``, it keeps running. Restarting it on the same
warehouse resumes from its checkpoint.

No query uses a watermark, because corrections must be accepted however late they arrive. State that is bounded
per account or per subtotal lives in Spark's state store. State that grows with the data lives in tables
partitioned by day, and each micro-batch reads only the partitions it affects.
"""
