"""Structured Streaming jobs over the profile topic and watched point folders."""
