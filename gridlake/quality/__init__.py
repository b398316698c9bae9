"""Data quality audits of source data, each layer's output and data loss between layers."""
