"""Column expressions built from column names or SQL strings and evaluated entirely in the JVM."""
