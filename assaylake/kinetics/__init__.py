"""Pharmacokinetics: distribution and elimination of molecules in mice."""
