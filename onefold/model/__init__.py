"""Declarative model of the member domain: tables, source feeds and identity rules."""
