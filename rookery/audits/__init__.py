"""Data quality audits for fetches, raw documents and cross-layer consistency."""
