"""DataFrame-to-DataFrame operators, composed into jobs in ``levylens.plans``."""
