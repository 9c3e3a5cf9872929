"""University pipelines: typed table loads with column defaults and serial keys."""
