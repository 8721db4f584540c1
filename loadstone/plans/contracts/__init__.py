"""Contract and customer ETL: extraction, contract enrichment, loading and reporting."""
