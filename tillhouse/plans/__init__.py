"""End-to-end batch jobs, each taking a source and a target."""
