"""JVM-native column expressions for exact monetary arithmetic, order timestamps and image headers."""
