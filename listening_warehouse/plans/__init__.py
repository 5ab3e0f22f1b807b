"""Reports and the warehouse pipeline."""
