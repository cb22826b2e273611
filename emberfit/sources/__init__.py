"""Readers and writers for tables with declared schemas, raw image files, text logs and committed checkpoints."""
