"""Readers and writers for feed rows, landings, page logs and checkpoints."""
