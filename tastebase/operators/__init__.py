"""DataFrame-to-DataFrame jobs: extraction, normalisation, loading and merging."""
