"""Column expressions for parsing, odds, dates, names, matchups and text formatting."""
