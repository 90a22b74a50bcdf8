"""Column-level functions: the date rule, date shapes and text cleaning."""
