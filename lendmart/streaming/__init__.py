"""Structured Streaming jobs that keep the bronze, silver and gold tables current."""
