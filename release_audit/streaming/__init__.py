"""Streaming: picking up release files as they land, with progress kept in checkpoints."""
