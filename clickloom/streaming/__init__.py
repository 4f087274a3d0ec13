"""Tables maintained by Structured Streaming. Late events are dropped only if a job is configured to do so."""
