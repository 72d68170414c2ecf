"""DataFrame-to-DataFrame steps: cleaning, limits, features, reports and audits.

Operators are lazy: none prints, collects or creates a session.
"""
