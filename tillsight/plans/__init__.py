"""Multi-step jobs: the snapshot store, replication, reports and folder-bound jobs."""
