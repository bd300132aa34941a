"""DataFrame-to-DataFrame operators: reports, checks, rules and audits."""
