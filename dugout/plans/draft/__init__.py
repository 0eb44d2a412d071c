"""Draft analytics: the realized value of each pick."""
