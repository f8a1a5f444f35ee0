"""Reports that return a DataFrame without writing output tables, in one package per domain."""
