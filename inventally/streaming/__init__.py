"""Structured Streaming jobs for the publication change feed and registry deliveries."""
