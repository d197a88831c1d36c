"""Readers and writers: tables, text lines, CSV, JSON and the other formats the jobs use."""
