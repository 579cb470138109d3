"""Table sources and sinks: raw folders, CSV files, published tables."""
