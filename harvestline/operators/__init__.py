"""DataFrame-to-DataFrame operators: observations and daily roll-ups, export
rules, cell merges, lookups, samples, glossaries, logger channels, store
reports and approximate summaries."""
