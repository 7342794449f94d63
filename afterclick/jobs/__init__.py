"""End-to-end batch jobs that read input paths and write results. Called by the CLI."""
