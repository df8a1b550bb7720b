"""Column functions: masks, codes and parsers built from native expressions."""
