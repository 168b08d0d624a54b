"""End-to-end jobs over the input tables; each public query takes (spark, folder)."""
