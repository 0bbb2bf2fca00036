"""Column expressions for the registry's domain logic. All of them run natively in the JVM."""
