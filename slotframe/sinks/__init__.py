"""Writers for result tables and grids."""
