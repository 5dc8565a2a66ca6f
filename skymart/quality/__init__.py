"""Input validation and audits of row loss and duplication in the mart."""
