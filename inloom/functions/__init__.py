"""Column expressions. Everything here builds JVM-side expressions; nothing runs per row in Python."""
