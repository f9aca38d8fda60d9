"""Amino acid sequence analysis."""
