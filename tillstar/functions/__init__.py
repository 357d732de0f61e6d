"""Column expressions for text, money, dates and CSV fields."""
