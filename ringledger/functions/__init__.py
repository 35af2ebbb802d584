"""Column expressions shared by the rest of the library."""
