"""Graph algorithms implemented as iterative joins, with an iteration count logarithmic in the graph size."""
