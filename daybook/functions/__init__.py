"""Column expressions for calendars, keys and business rules, using only Spark built-ins."""
