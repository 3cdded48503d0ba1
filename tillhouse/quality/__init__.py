"""Data-quality rules, profiles and audits."""
