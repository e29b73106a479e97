"""Tables maintained incrementally from continuous feeds with Structured Streaming.

Sales corrections can arrive months late, so no watermark is used to drop late data. Unbounded state
is therefore stored in partitioned tables. Spark's state store holds only calendar-bounded state, such
as one row per store and window. Results are independent of arrival order, batch boundaries and restarts.
"""
