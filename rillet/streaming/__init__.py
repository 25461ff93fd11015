"""Running streaming queries and landing their output."""
