"""Column builders shared by the operators. All stay JVM-side."""
