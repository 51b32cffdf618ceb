"""Multi-step batch jobs that read, validate and write stored data."""
