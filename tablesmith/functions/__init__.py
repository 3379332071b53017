"""Row-level expressions. All of them run inside the JVM."""
