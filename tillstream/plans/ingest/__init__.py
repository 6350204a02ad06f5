"""Raw data ingestion: collection, loading, publishing, archiving and deduplication."""
