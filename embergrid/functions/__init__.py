"""Column expressions that run natively in the JVM, tolerate malformed input and are time zone independent."""
