"""Data sources: tables, CSV manifests, the URL topic, Git remotes, checkouts and results files."""
