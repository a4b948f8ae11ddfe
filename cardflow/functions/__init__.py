"""Column expressions: strict field readers and case-insensitive text tests."""
