"""Column -> Column expressions: tokens, hashtags, clients and time parsing."""
