"""DataFrame-to-DataFrame operators of the audit: typing, identity, rules, routing, comparison, drift."""
