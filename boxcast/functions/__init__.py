"""Column expressions: parsing raw text, efficiency ratings and display labels."""
