"""Document quality filtering with repetition rules and a learned ranking model."""
