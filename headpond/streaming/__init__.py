"""Structured Streaming jobs for incoming responses, requests and dam edits."""
