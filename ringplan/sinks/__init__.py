"""Idempotent writers that can be retried after an interruption without losing or duplicating rows."""
