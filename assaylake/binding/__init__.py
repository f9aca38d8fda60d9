"""Binding experiment analysis: protein affinity, batch effects and assay drift."""
