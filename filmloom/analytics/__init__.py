"""Reports on the cleaned tables: credits, genres, financials and audience ratings."""
