"""Readers and writers for recorded tables, CSV folders, batch logs and scratch space."""
