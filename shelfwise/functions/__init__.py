"""Column expressions shared by the jobs; all built-in, all JVM-side."""
