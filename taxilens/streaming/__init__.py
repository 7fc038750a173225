"""Structured Streaming versions of the reports: current results while trips arrive."""
