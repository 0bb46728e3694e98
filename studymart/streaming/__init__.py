"""Structured Streaming versions of the warehouse stages. Results are independent of arrival order."""
