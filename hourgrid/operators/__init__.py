"""DataFrame-to-DataFrame operators for series building, cleaning and statistics."""
