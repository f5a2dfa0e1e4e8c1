"""Statistical models fitted to stored bars."""
