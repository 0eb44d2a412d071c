"""Transfer market analysis: requests, their outcomes and the points gained."""
