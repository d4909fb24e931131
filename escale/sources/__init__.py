"""Readers and writers. None of them deletes a caller-supplied path."""
