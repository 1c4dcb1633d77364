"""Batch jobs that combine operators with quarantine, output and restart handling."""
