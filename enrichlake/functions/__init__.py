"""Column expressions: exact decimal arithmetic, label translations, derived metrics, parsing."""
