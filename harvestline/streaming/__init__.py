"""Structured Streaming jobs that keep tables current as readings and logger
files arrive; each resumes from its checkpoint after a stop."""
