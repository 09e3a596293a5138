"""Column expressions shared by the plans. All are built-ins and run in the JVM."""
