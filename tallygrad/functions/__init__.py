"""Native column expressions that run in the JVM, and array conversion helpers shared by tasks."""
