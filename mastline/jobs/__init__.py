"""Idempotent batch jobs that maintain persisted tables. Rerunning after a failure does not duplicate rows."""
