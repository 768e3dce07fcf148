"""DataFrame-to-DataFrame steps: filters, weekly aggregates, reshaping and windows."""
