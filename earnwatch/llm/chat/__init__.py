"""Convert conversations to training text with a loss mask."""
