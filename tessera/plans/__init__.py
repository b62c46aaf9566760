"""Jobs composed from the operators: mapping loads, billing feeds, audits, profiles, marts."""
