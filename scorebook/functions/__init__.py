"""Column expressions. All are composed of built-in Spark functions and run inside the JVM."""
