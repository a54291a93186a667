"""Analytic plans over the keyed observation table and the landed records."""
