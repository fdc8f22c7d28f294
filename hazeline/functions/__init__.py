"""Column functions. All use built-in Spark expressions, so they run in generated JVM code."""
