"""Named jobs over a folder of input tables, built from the operators."""
