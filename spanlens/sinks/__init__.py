"""Writers for CSV files and for multi-table stores with atomic commits."""
