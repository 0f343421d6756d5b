"""Column-expression builders: text handling, CSV fields, typing, keys and rule families."""
