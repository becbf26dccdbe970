"""Column expressions shared by the operators: character classes, patterns and text helpers."""
