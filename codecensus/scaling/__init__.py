"""General-purpose utilities that keep tasks balanced under data skew."""
