"""DataFrame operators: cleaning, profiling, tiling, pair counting, state merges."""
