"""DataFrame-in, DataFrame-out operators: profiles, segments, reports, series, funnel, terms."""
