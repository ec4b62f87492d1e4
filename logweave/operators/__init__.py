"""DataFrame-to-DataFrame transforms; each runs on batch and streaming input."""
