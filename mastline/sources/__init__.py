"""Data sources and storage: input tables, switch files and persisted tables."""
