"""Column expressions for UTC date arithmetic, JSON documents and geographic coordinates."""
