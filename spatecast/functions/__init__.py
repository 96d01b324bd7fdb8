"""Column functions for parsing, classifying and formatting values. All run natively in the JVM."""
