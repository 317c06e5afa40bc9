"""End-to-end pipelines for a scheduler: build the star schema, gate it on quality checks, or refresh it daily."""
