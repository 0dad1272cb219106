"""Row-level expressions for geometry, projections, text and field names."""
