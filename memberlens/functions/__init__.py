"""Column-level building blocks: tag predicates, date styles and log-line parsing."""
