"""Data quality checks that emulate database constraints and audit deliveries and stored rates."""
