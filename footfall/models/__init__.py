"""Models trained on cleaned events."""
