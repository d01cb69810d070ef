"""End-to-end jobs and reports over the lake tables."""
