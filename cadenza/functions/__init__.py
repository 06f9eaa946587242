"""Column-expression helpers used by the operators; all stay JVM-side."""
