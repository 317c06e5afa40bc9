"""Column expressions for monetary amounts, dates and manually entered text. All run natively in the JVM."""
