"""Input readers and atomic storage for results."""
