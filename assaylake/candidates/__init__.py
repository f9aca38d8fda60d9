"""Candidate selection: protein rankings, trade-offs and progress per target."""
