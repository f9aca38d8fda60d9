"""The three analytical tables rebuilt on every run, and broader exposure summaries."""
