"""Structured Streaming jobs, and the sources and tables that make them safe to stop and resume."""
