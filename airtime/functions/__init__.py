"""Column expressions: parsing raw text, ratios, formats and JSON layouts.

Everything here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation with no Python per row."""
