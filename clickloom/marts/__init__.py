"""Data marts: reporting tables derived from the star schema."""
