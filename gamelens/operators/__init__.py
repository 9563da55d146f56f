"""DataFrame operators over catalog, chart, review and request tables."""
