"""End-to-end jobs: pure pipelines, jobs that publish snapshots, and per-query runners."""
