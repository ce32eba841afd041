"""Column expressions for parsing the shop's raw text formats. All run natively in the JVM."""
