"""Column expressions. All of them are evaluated in the JVM and are safe under ANSI mode."""
