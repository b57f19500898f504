"""Statistical models of slot traffic and revenue."""
