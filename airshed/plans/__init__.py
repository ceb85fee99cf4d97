"""Jobs: the operators wired to a folder of input tables."""
