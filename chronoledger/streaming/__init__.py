"""Tables maintained incrementally from change streams.

Events may arrive months late and must still be processed, which rules out watermarks. State is
therefore kept in the published tables rather than in unbounded state stores.
"""
