"""Readers and writers for input tables, service responses, exports and versioned tables."""
