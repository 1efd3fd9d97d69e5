"""Dashboard views built on the typed tables, and the refresh job that publishes them."""
