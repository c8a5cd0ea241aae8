"""Column expressions shared by the operators; all built-in and JVM-side."""
