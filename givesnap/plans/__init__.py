"""Feature blocks and reports composed from the generic operators."""
