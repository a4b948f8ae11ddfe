"""DataFrame-to-DataFrame building blocks: extract steps, joins, quality, history, file audits, groups."""
