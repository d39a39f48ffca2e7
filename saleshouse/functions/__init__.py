"""Column expressions shared by the loaders, audits and marts, all built from built-in functions."""
