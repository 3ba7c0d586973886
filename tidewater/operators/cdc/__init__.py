"""Change-data-capture operators: decode a change log, validate and route it,
normalize column types, render SQL, and replay it into replica tables."""
