"""Jobs and queries over a folder of input tables, composed from the operators."""
