"""Column expressions: typing of landed text, dates, exact money."""
