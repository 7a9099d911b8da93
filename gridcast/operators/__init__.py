"""DataFrame operators: each takes and returns DataFrames, with no actions inside
unless a docstring says it validates something eagerly."""
