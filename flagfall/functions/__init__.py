"""Column expressions that use only built-in functions, so they run in generated JVM code."""
