"""Readers for raw device exports, the meter registry and the request logs."""
