"""DataFrame transformations and shared helpers that build the silver and gold layers."""
