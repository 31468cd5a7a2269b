"""Layer transforms: pure ``DataFrame -> DataFrame`` functions from feeds to
raw tables, staging, the star schema, marts and reports."""
