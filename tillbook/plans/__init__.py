"""End-to-end batch jobs that read input files or collections and publish reports."""
