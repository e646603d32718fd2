"""Models trained on shop traffic."""
