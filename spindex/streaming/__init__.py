"""Structured Streaming jobs over the request stream and the corpus change feed."""
