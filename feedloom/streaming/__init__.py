"""Structured Streaming jobs over an incoming drop of JSON lines."""
