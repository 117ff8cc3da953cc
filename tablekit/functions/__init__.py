"""Column expressions that add behaviour to Spark's built-ins: dates and text."""
