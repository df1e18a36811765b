"""Column expressions: rounding rules, calendar arithmetic and JSON inspection."""
