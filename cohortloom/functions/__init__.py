"""Column expressions. Every argument that accepts a Column also accepts a column name."""
