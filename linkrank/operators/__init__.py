"""DataFrame-to-DataFrame graph operators."""
