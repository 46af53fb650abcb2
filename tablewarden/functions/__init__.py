"""Column expressions. All run inside the JVM, except for password hashing."""
