"""Model preparation, fitting and diagnostics on the donor snapshot."""
