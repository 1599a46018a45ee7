"""Column expressions shared by the jobs (all JVM built-ins, no Python UDFs)."""
