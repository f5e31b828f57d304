"""Structured Streaming jobs whose results are independent of arrival order, batch boundaries and restarts.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark. State is kept per day, period or episode
where possible, either in Spark's state store or in the published table itself.
"""
