"""DataFrame transformations for dashboard panels and match result analyses."""
