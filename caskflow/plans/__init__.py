"""Multi-step jobs: layer refreshes, partitioned exports, incremental marts."""
