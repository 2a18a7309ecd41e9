"""Column expressions. All use Spark built-in functions, so they run as generated JVM code."""
