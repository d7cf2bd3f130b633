"""Data sinks: scratch tables, staged outputs, ordered text files and versioned tables."""
