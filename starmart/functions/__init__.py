"""Column expressions and key helpers: typed parsing, surrogate keys, survivors, row ids."""
