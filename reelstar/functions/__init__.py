"""Column expressions used by the catalogue jobs; all run inside the JVM except
the Unicode decomposition step of name folding."""
