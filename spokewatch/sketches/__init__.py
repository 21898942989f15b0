"""Approximate aggregations that use small mergeable sketches to avoid a full-table shuffle."""
