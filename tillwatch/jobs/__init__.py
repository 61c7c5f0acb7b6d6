"""End-to-end jobs that read, transform and write data, run from a scheduler or the command line."""
