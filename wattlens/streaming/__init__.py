"""Tables kept current by Structured Streaming."""
