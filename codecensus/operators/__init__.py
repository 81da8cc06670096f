"""DataFrame transformations from URLs and files to metrics, shared by batch and streaming."""
