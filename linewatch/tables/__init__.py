"""Persisted tables that are kept up to date as new events are loaded."""
