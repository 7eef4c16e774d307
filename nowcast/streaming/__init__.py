"""Structured Streaming jobs over landed files, checkpointed so a restart neither
drops nor repeats rows."""
