"""Readers and writers for panels, uploaded files, updatable tables and saved models."""
