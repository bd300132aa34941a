"""Multi-step jobs: replaying the raw log, ingesting captures, maintenance, SQL views."""
