"""Column-level functions: Java-compatible text splitting, strict reading
parsing, Java-style number formatting and time attributes."""
