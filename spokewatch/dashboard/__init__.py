"""Dashboard data layer: views, filters and chart aggregations."""
