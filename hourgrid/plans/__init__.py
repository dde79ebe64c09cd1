"""End-to-end jobs over the trip, feed and zone tables."""
