"""Reports: dashboard measures, data-quality findings, gap filling and trends."""
