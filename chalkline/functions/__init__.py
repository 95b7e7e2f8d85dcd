"""Column expressions for text cleaning, timestamps, JSON payloads and rates. All run in the JVM."""
