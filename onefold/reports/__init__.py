"""Read-only audits, profiles and lookups over the stored layers."""
