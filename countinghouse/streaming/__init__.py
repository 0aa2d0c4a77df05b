"""Tables maintained incrementally with Structured Streaming.

Data can arrive weeks late and must not be dropped, so no job sets a watermark. Each job produces
the same final table regardless of arrival order, batch boundaries or restarts.
"""
