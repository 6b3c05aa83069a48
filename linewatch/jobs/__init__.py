"""End-to-end jobs that read delivered files and write result tables."""
