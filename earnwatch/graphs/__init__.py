"""Graph algorithms implemented with iterative joins.

Each iteration checkpoints its state to shared storage, so query plans stay short and losing an
executor costs at most one iteration. Path shortcutting keeps the number of iterations roughly
logarithmic in the length of a chain. No iteration enumerates node pairs beyond the edge list.
"""
