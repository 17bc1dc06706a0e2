"""Readers: stored tables, raw logs, the sample topic and the point store."""
