"""Readers and writers at the edges of a job: topics, dropped files, landing lines, tables."""
